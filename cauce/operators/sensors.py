"""Sensor table work: preview, charting series, device names, hourly means and re-insert removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.coerce import normalise_label
from cauce.operators.ordering import global_position

READING_COLUMNS = ("id", "dispositivo", "temperatura", "humedad", "fecha")
READING_MEASURES = ("temperatura", "humedad")


def first_rows(readings: DataFrame, n: int = 20, key: str = "id") -> DataFrame:
    """The n rows with the smallest key, values unchanged; a top-n sort that keeps n rows per task."""
    return readings.orderBy(F.col(key).asc_nulls_last()).limit(n)


def time_series(readings: DataFrame, dispositivo: str | None = None) -> DataFrame:
    """Rows with a reading time, in (fecha, id) order, with their 1-based place ``pos``.

    Measures come out as double for charting. Places are numbered per time range
    and shifted by the row counts of earlier ranges, so no task holds the series.
    """
    rows = readings.where(F.col("fecha").isNotNull())
    if dispositivo is not None:
        rows = rows.where(F.col("dispositivo") == F.lit(dispositivo))
    rows = rows.select(
        "id",
        "fecha",
        "dispositivo",
        F.col("temperatura").cast("double").alias("temperatura"),
        F.col("humedad").cast("double").alias("humedad"),
    )
    numbered = global_position(rows, [F.col("fecha"), F.col("id")], F.unix_micros("fecha"), out="_pos")
    return numbered.select((F.col("_pos") + 1).alias("pos"), "id", "fecha", "dispositivo", "temperatura", "humedad")


def device_names(readings: DataFrame) -> DataFrame:
    """Each distinct raw device name (null included) with its normalised form and row count."""
    return readings.groupBy("dispositivo").agg(F.count(F.lit(1)).alias("n")).select(
        "dispositivo", normalise_label(F.col("dispositivo")).alias("normalised"), "n"
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Per normalised device and UTC hour: rows, mean temperature and mean humidity as double.

    The device name is normalised before grouping, so case and padding variants
    of one device fall into one group; the aggregate combines map-side.
    """
    return (
        readings.where(F.col("fecha").isNotNull())
        .groupBy(normalise_label(F.col("dispositivo")).alias("device"), F.date_trunc("hour", "fecha").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("temperatura").cast("double")).alias("temperatura_mean"),
            F.avg(F.col("humedad").cast("double")).alias("humedad_mean"),
        )
    )


def drop_reinserts(readings: DataFrame, content: tuple[str, ...] = ("dispositivo", "temperatura", "humedad", "fecha")) -> DataFrame:
    """Keep the smallest id of every set of rows equal in ``content`` (null equals null).

    Grouping treats nulls as one value, and the minimum combines map-side, so
    a large set of copies is reduced before the shuffle.
    """
    kept = readings.groupBy(*content).agg(F.min("id").alias("id"))
    return kept.select(*readings.columns)


def reading_gaps(readings: DataFrame, min_gap_seconds: int = 3_600, bucket_seconds: int = 3_600) -> DataFrame:
    """Per normalised device, each pair of consecutive reading times further apart than ``min_gap_seconds``.

    Output: device, gap_start (the earlier reading), gap_end (the next one) and
    gap_minutes. Rows without a time are left out; equal times count once.

    A window over a device's whole history would put a busy device into one task.
    Instead the previous time is found within (device, time bucket) partitions,
    and for the first reading of a bucket it is the last time of the device's
    nearest earlier non-empty bucket, taken from a table with one row per
    (device, bucket).
    """
    bucket_us = bucket_seconds * 1_000_000
    times = (
        readings.where(F.col("fecha").isNotNull())
        .select(normalise_label(F.col("dispositivo")).alias("device"), F.col("fecha"))
        .distinct()
        .withColumn("_b", F.floor(F.unix_micros("fecha") / F.lit(bucket_us)).cast("long"))
    )
    within = times.withColumn("_prev", F.lag("fecha").over(Window.partitionBy("device", "_b").orderBy("fecha")))
    last_per_bucket = times.groupBy("device", "_b").agg(F.max("fecha").alias("_last"))
    carried = last_per_bucket.select(
        F.col("device").alias("_d"), F.col("_b").alias("_bb"), F.lag("_last").over(Window.partitionBy("device").orderBy("_b")).alias("_carry")
    )
    joined = within.join(carried, F.col("device").eqNullSafe(F.col("_d")) & (F.col("_b") == F.col("_bb")))
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap_us = F.unix_micros("fecha") - F.unix_micros(prev)
    return joined.where(prev.isNotNull() & (gap_us > F.lit(min_gap_seconds * 1_000_000))).select(
        "device", prev.alias("gap_start"), F.col("fecha").alias("gap_end"), (gap_us / F.lit(60_000_000.0)).alias("gap_minutes")
    )
