"""Percentiles and the time split of tables large enough that only a part of their rows is put in order."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cauce.operators.ordering import rank_bounds
from cauce.operators.profile import DESCRIBE_QUANTILES, exact_percentiles

ROWS = 150_000


def test_percentiles_of_many_values_are_exact(spark):
    # Made-up values: distinct ones, a few heavy ones, and some that are missing or not a number.
    spread = F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double") / 7
    rows = spark.range(ROWS).select(
        F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 50 == 1, float("nan")).otherwise(spread).alias("many"), (F.col("id") % 3).alias("few")
    )
    got = {r["column"]: r for r in exact_percentiles(rows, ["many", "few"]).collect()}
    for name, values in rows.toPandas().items():
        for label, q in DESCRIBE_QUANTILES:
            assert got[name][label] == pytest.approx(np.nanquantile(values.to_numpy(dtype=float), q), rel=1e-12)


def test_few_rows_are_left_to_order(spark):
    bounds = rank_bounds(spark.range(ROWS), {"id": F.col("id")}, [0.5, 0.8])["id"]
    assert all(lo <= q * ROWS <= hi and hi - lo < ROWS / 100 for (lo, hi), q in zip(bounds, (0.5, 0.8), strict=True))
    assert rank_bounds(spark.range(100), {"id": F.col("id")}, [0.5]) == {}
