"""Sensor table jobs against their DuckDB statements over the same tables."""

import os

import pytest

from cauce.plans import sensor_jobs as sj
from tests.oracle import assert_same, duck

CASES = [
    (sj.sensor_table_preview, sj.SENSOR_TABLE_PREVIEW_SQL),
    (sj.sensor_time_series, sj.SENSOR_TIME_SERIES_SQL),
    (sj.sensor_missingness_profile, sj.SENSOR_MISSINGNESS_PROFILE_SQL),
    (sj.sensor_numeric_describe, sj.SENSOR_NUMERIC_DESCRIBE_SQL),
    (sj.sensor_reinsert_dedupe, sj.SENSOR_REINSERT_DEDUPE_SQL),
    (sj.sensor_device_name_normalise, sj.SENSOR_DEVICE_NAME_NORMALISE_SQL),
    (sj.sensor_hourly_means, sj.SENSOR_HOURLY_MEANS_SQL),
    (sj.sensor_reading_gaps, sj.SENSOR_READING_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base, sql), rtol=1e-7, atol=1e-9)


def test_time_series_filters_one_device_exactly(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = sj.sensor_time_series(spark, base, dispositivo="sensor_norte")
    expected = duck(
        base,
        "SELECT row_number() OVER (ORDER BY fecha, id) AS pos, id, fecha, dispositivo, CAST(temperatura AS DOUBLE) AS temperatura, "
        "CAST(humedad AS DOUBLE) AS humedad FROM sensor_readings WHERE fecha IS NOT NULL AND dispositivo = 'sensor_norte'",
    )
    assert_same(got, expected)


def test_normalised_names_ignore_case_and_padding(spark):
    from cauce.operators.sensors import device_names

    df = spark.createDataFrame(
        [(1, " Sensor_Galpón "), (2, "SENSOR_GALPÓN"), (3, "sensor galpón"), (4, None)], "id bigint, dispositivo string"
    )
    got = {r["dispositivo"]: r["normalised"] for r in device_names(df).collect()}
    assert got == {" Sensor_Galpón ": "sensor_galpón", "SENSOR_GALPÓN": "sensor_galpón", "sensor galpón": "sensor galpón", None: None}


def test_gaps_cross_bucket_edges_and_skip_equal_times(spark):
    import datetime

    from cauce.operators.sensors import reading_gaps

    t0 = datetime.datetime(2025, 1, 1, 0, 0, 0)
    rows = [
        (1, "a", t0),
        (2, "a", t0),  # same instant: counts once
        (3, "a", t0 + datetime.timedelta(minutes=30)),
        (4, "a", t0 + datetime.timedelta(hours=5, minutes=1)),  # several empty buckets before it
        (5, " A ", t0 + datetime.timedelta(hours=5, minutes=50)),  # same device after normalising
        (6, "b", t0 + datetime.timedelta(hours=2)),
        (7, None, t0),
        (8, None, t0 + datetime.timedelta(hours=3)),
        (9, "b", None),
    ]
    readings = spark.createDataFrame(rows, "id bigint, dispositivo string, fecha timestamp")
    got = {(r["device"], r["gap_minutes"]) for r in reading_gaps(readings, min_gap_seconds=3600).collect()}
    assert got == {("a", 271.0), (None, 180.0)}
