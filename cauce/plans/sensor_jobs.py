"""Sensor table jobs: preview, time series, quality profiles, device names, hourly means, re-inserts.

Each job takes the folder holding the tables and returns its result DataFrame.
The source table may equally come from the relational database through
:func:`cauce.sources.jdbc.read_jdbc`; the ``*_from`` functions take that frame.
The ``*_SQL`` constants state the results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cauce.operators import outliers, profile, sensors
from cauce.plans.common import report
from cauce.sources.tables import read_table


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_readings")


def sensor_table_preview_from(readings: DataFrame, n: int = 20) -> DataFrame:
    """First n rows by id; reports the schema (name, type, nullability) and the total row count.

    Any read or connect error propagates and fails the job.
    """
    schema = [
        {"name": f.name, "type": f.dataType.simpleString(), "nullable": f.nullable} for f in readings.schema.fields
    ]
    report("sensor_table_preview", schema=schema, rows=readings.count())
    return sensors.first_rows(readings, n)


def sensor_table_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return sensor_table_preview_from(_readings(spark, base), n)


SENSOR_TABLE_PREVIEW_SQL = "SELECT id, dispositivo, temperatura, humedad, fecha FROM sensor_readings ORDER BY id LIMIT 20\n"


def sensor_time_series(spark: SparkSession, base: str, dispositivo: str | None = None) -> DataFrame:
    return sensors.time_series(_readings(spark, base), dispositivo)


SENSOR_TIME_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY fecha, id) AS pos, id, fecha, dispositivo,
  CAST(temperatura AS DOUBLE) AS temperatura, CAST(humedad AS DOUBLE) AS humedad
FROM sensor_readings WHERE fecha IS NOT NULL
"""


def sensor_missingness_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.missingness_profile(_readings(spark, base).select(*sensors.READING_COLUMNS))


SENSOR_MISSINGNESS_PROFILE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY pct_missing DESC, \"column\") AS INTEGER) AS pos, \"column\", pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", 100.0 * (count(*) - count({c})) / count(*) AS pct_missing FROM sensor_readings"
        for c in sensors.READING_COLUMNS
    )
    + "\n) m"
)


def sensor_numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.numeric_describe(_readings(spark, base), list(sensors.READING_MEASURES))


SENSOR_NUMERIC_DESCRIBE_SQL = (
    "WITH v AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM sensor_readings" for c in sensors.READING_MEASURES
    )
    + """)
SELECT "column", count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM v GROUP BY "column"
"""
)


def sensor_reinsert_dedupe(spark: SparkSession, base: str) -> DataFrame:
    return sensors.drop_reinserts(_readings(spark, base))


SENSOR_REINSERT_DEDUPE_SQL = """
SELECT id, dispositivo, temperatura, humedad, fecha FROM (
  SELECT *, row_number() OVER (PARTITION BY dispositivo, temperatura, humedad, fecha ORDER BY id) AS rn
  FROM sensor_readings) WHERE rn = 1
"""


def sensor_device_name_normalise(spark: SparkSession, base: str) -> DataFrame:
    return sensors.device_names(_readings(spark, base))


# Device name normalisation in DuckDB: outer white space removed, Unicode lower case.
NORMALISED_DEVICE_SQL = "lower(regexp_replace(dispositivo, '^\\s+|\\s+$', '', 'g'))"

SENSOR_DEVICE_NAME_NORMALISE_SQL = f"""
SELECT dispositivo, {NORMALISED_DEVICE_SQL} AS normalised, count(*) AS n FROM sensor_readings GROUP BY dispositivo
"""


def sensor_hourly_means(spark: SparkSession, base: str) -> DataFrame:
    return sensors.hourly_means(_readings(spark, base))


SENSOR_HOURLY_MEANS_SQL = f"""
SELECT {NORMALISED_DEVICE_SQL} AS device, date_trunc('hour', timezone('UTC', fecha)) AS hour, count(*) AS n,
  avg(CAST(temperatura AS DOUBLE)) AS temperatura_mean, avg(CAST(humedad AS DOUBLE)) AS humedad_mean
FROM sensor_readings WHERE fecha IS NOT NULL GROUP BY 1, 2
"""


def sensor_reading_gaps(spark: SparkSession, base: str, min_gap_minutes: int = 60) -> DataFrame:
    """Stretches longer than ``min_gap_minutes`` in which a device sent no reading."""
    return sensors.reading_gaps(_readings(spark, base), min_gap_seconds=min_gap_minutes * 60)


SENSOR_READING_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT {NORMALISED_DEVICE_SQL} AS device, fecha FROM sensor_readings WHERE fecha IS NOT NULL),
l AS (SELECT device, fecha, lag(fecha) OVER (PARTITION BY device ORDER BY fecha) AS prev FROM r)
SELECT device, prev AS gap_start, fecha AS gap_end, (epoch_us(fecha) - epoch_us(prev)) / 60000000.0 AS gap_minutes
FROM l WHERE prev IS NOT NULL AND epoch_us(fecha) - epoch_us(prev) > CAST(3600 AS BIGINT) * 1000000
"""


def sensor_outlier_readings(spark: SparkSession, base: str, k: float = 3) -> DataFrame:
    """Readings more than ``k`` quartile distances outside the middle half of their device's values."""
    return outliers.outlier_readings(_readings(spark, base), k)


# Values times 400 are whole numbers whose quartiles are whole as well, so doubles hold the limits exactly.
SENSOR_OUTLIER_READINGS_SQL = f"""
WITH r AS (SELECT id, {NORMALISED_DEVICE_SQL} AS device, fecha, temperatura, humedad FROM sensor_readings WHERE dispositivo IS NOT NULL),
v AS (SELECT id, 'temperatura' AS measure, device, fecha, temperatura AS value FROM r WHERE temperatura IS NOT NULL
  UNION ALL SELECT id, 'humedad', device, fecha, humedad FROM r WHERE humedad IS NOT NULL),
q AS (SELECT device, measure, quantile_cont(CAST(CAST(value AS DECIMAL(18, 2)) * 400 AS DOUBLE), 0.25) AS q1,
  quantile_cont(CAST(CAST(value AS DECIMAL(18, 2)) * 400 AS DOUBLE), 0.75) AS q3 FROM v GROUP BY ALL)
SELECT id, measure, device, fecha, value, (q1 - 3 * (q3 - q1)) / 400 AS lower, (q3 + 3 * (q3 - q1)) / 400 AS upper
FROM v JOIN q USING (device, measure)
WHERE CAST(value AS DECIMAL(18, 2)) * 400 < q1 - 3 * (q3 - q1) OR CAST(value AS DECIMAL(18, 2)) * 400 > q3 + 3 * (q3 - q1)
"""
