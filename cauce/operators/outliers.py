"""Sensor readings far outside what their device usually reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.functions.coerce import normalise_label


def _quartile_times_four(quarter: int) -> Column:
    """Four times the quartile, which keeps it exact: its place among the values is a whole number of quarters."""
    place = F.lit(quarter) * (F.col("total") - 1)
    below, above = (F.min(F.when(F.col("upto") > at, F.col("value"))) for at in (F.floor(place / 4), F.ceil(place / 4)))
    part = F.first(place % 4)
    return below * (F.lit(4) - part) + above * part


def usual_ranges(values: DataFrame, k: float = 3) -> DataFrame:
    """Per device and measure, four times the limits ``q1 - k * (q3 - q1)`` and ``q3 + k * (q3 - q1)``.

    Values are counted before they are put in order. With two decimals a measure has at
    most 200,000 different ones, so the busiest device is still a small group.
    """
    group = ["device", "measure"]
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    placed = counts.select(
        *group, "value", F.sum("n").over(Window.partitionBy(*group).orderBy("value")).alias("upto"), F.sum("n").over(Window.partitionBy(*group)).alias("total")
    )
    quartiles = placed.groupBy(*group).agg(_quartile_times_four(1).alias("q1"), _quartile_times_four(3).alias("q3"))
    reach = F.lit(Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    return quartiles.select(*group, (F.col("q1") - reach).alias("lower4"), (F.col("q3") + reach).alias("upper4"))


def outlier_readings(readings: DataFrame, k: float = 3, measures: tuple[str, ...] = ("temperatura", "humedad")) -> DataFrame:
    """One row per reading and measure outside its device's usual range, with the range.

    Quartiles are exact and limits are compared as decimals, so a value that equals a limit
    is never listed. Readings without a device are left out; a missing time does not matter.
    """
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DECIMAL(5,2))" for m in measures)
    values = (
        readings.where("dispositivo IS NOT NULL")
        .select("id", normalise_label(F.col("dispositivo")).alias("device"), "fecha", F.expr(f"stack({len(measures)}, {pairs}) AS (measure, value)"))
        .where("value IS NOT NULL")
    )
    found = values.join(usual_ranges(values, k), ["device", "measure"]).where("value * 4 < lower4 OR value * 4 > upper4")
    limits = [(F.col(f"{side}4").cast("double") / 4).alias(side) for side in ("lower", "upper")]
    return found.select("id", "measure", "device", "fecha", "value", *limits)
