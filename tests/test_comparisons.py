"""Jobs that compare: readings with their device's range, a table with its copy, new payments with old ones."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cauce.operators.copies import copy_differences
from cauce.operators.drift import feature_drift
from cauce.operators.outliers import outlier_readings
from cauce.plans.sensor_jobs import SENSOR_OUTLIER_READINGS_SQL, sensor_outlier_readings
from tests.oracle import assert_same, duck

READING = "id long, dispositivo string, temperatura decimal(5,2), humedad decimal(5,2), fecha timestamp"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(sensor_outlier_readings, SENSOR_OUTLIER_READINGS_SQL)])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base, sql))


def test_a_value_at_the_limit_is_usual(spark):
    # Made-up readings. Quartiles of 0.01 .. 0.06 are 0.0225 and 0.0475, so k = 3 allows up to 0.1225; k = 1.1 up to 0.075.
    rows = [(i, " Norte" if i % 2 else "NORTE ", Decimal(i) / 100, None, None) for i in range(1, 7)]
    frame = spark.createDataFrame([*rows, (7, None, Decimal(900), None, None), (8, "solo", Decimal(900), Decimal(-5), None)], READING)
    assert outlier_readings(frame).count() == 0
    # 0, 0, 4, 4, 16 has quartiles 0 and 4: 16 is the limit itself, and one hundredth more is beyond it.
    for last, found in ((Decimal("16.00"), []), (Decimal("16.01"), [(5, "temperatura", "a", 16.0)])):
        values = [Decimal(0), Decimal(0), Decimal(4), Decimal(4), last]
        frame = spark.createDataFrame([(i, "a", v, None, None) for i, v in enumerate(values, 1)], READING)
        assert [(r.id, r.measure, r.device, r.upper) for r in outlier_readings(frame).collect()] == found
    assert outlier_readings(frame.limit(0)).count() == 0


def test_copies_are_compared_by_value(spark):
    table = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (4, "d", 4.0), (5, None, None)], "id long, name string, x double")
    copy = spark.createDataFrame(
        [(1.0, 1, "a", 7), (None, 2, "", 7), (None, 3, "c", 7), (None, 3, "C", 7), (6.0, 6, "f", 7), (6.0, 6, "f", 7), (None, 5, None, 7)], "x double, id long, name string, run int"
    )
    got = sorted((r.id, r.problem, r.differs) for r in copy_differences(table, copy).collect())
    assert got == [(2, "changed", "name,x"), (3, "changed", "name"), (3, "repeated", None), (4, "missing", None), (6, "extra", None), (6, "repeated", None)]
    assert copy_differences(table, table).count() == 0
    assert copy_differences(table, table.limit(0)).where("problem = 'missing'").count() == 5


def test_drift_is_the_same_both_ways(spark):
    old = spark.createDataFrame([(1.0, "a", None), (2.0, "a", None), (None, "b", None), (4.0, None, None)], "x double, c string, nothing double")
    new = spark.createDataFrame([(3.0, "A", 1.0), (4.0, "b", 1.0)], "x double, c string, nothing double")

    def drift(a, b):
        return {r.feature: tuple(r)[1:] for r in feature_drift(a, b, ["x", "nothing"], ["c"]).collect()}

    there, back = drift(old, new), drift(new, old)
    assert there["x"] == (0.25, 0.0, pytest.approx(2 / 3)) and there["c"] == (0.25, 0.0, pytest.approx(2 / 3)) and there["nothing"] == (1.0, 0.0, None)
    assert {f: v[2] for f, v in there.items()} == pytest.approx({f: v[2] for f, v in back.items()})
    assert drift(old, old)["x"][2] == 0 and drift(old, new.where(F.lit(False)))["x"] == (0.25, None, None)
