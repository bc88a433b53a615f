"""Fraud-rate cuts of the typed payments: by day, by category value, by payer, by count bin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.payments import CATEGORY_DIMENSIONS


def _rate(label: str = "is_fraud") -> Column:
    return F.avg(F.col(label).cast("double"))


def daily_fraud_rate(payments: DataFrame, ts: str = "event_ts", label: str = "is_fraud") -> DataFrame:
    """Rows and fraud rate per UTC calendar day; rows without a time are left out.

    Empty when the table lacks ``ts``; without ``label`` the rate is the day's number of rows.
    """
    if ts not in payments.columns:
        return payments.sparkSession.createDataFrame([], "day date, n bigint, fraud_rate double")
    rate = _rate(label) if label in payments.columns else F.count(F.lit(1)).cast("double")
    return (
        payments.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(ts).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), rate.alias("fraud_rate"))
    )


def top_rate_by_dimension(
    payments: DataFrame,
    dimensions: tuple[str, ...] = CATEGORY_DIMENSIONS,
    min_count: int = 100,
    top_n: int = 15,
    label: str = "is_fraud",
    measure: str = "amount",
) -> DataFrame:
    """Per dimension, the values with the highest fraud rate among those with at least ``min_count`` rows.

    All dimensions are unpivoted into (dimension, value) and counted in one
    aggregate, so the table is scanned once; map-side partial aggregation absorbs
    hot values. The per-dimension top-n runs as a group-limited window that keeps
    only ``top_n`` rows per dimension before its shuffle. Missing dimensions are skipped;
    without ``measure`` the mean is the number of rows, and without ``label`` there is nothing to rank.
    """
    present = [d for d in dimensions if d in payments.columns]
    if not present or label not in payments.columns:
        return payments.sparkSession.createDataFrame(
            [], "dimension string, value string, rank int, n bigint, fraud_rate double, amount_mean double"
        )
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in present)
    amount = F.col(measure) if measure in payments.columns else F.lit(None)
    mean = F.avg("_x") if measure in payments.columns else F.count(F.lit(1)).cast("double")
    long = payments.select(
        F.expr(f"stack({len(present)}, {pairs}) AS (dimension, value)"), F.col(label).alias("_y"), amount.alias("_x")
    ).where(F.col("value").isNotNull())
    groups = (
        long.groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_y").cast("double")).alias("fraud_rate"), mean.alias("amount_mean"))
        .where(F.col("n") >= min_count)
    )
    order = Window.partitionBy("dimension").orderBy(F.col("fraud_rate").desc(), F.col("value").asc())
    return (
        groups.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("dimension", "value", "rank", "n", "fraud_rate", "amount_mean")
    )


def daily_and_category_cuts(payments: DataFrame, min_count: int = 100, top_n: int = 15) -> DataFrame:
    """The daily series (dimension 'day') and the category cuts in one table: dimension, value, n, fraud_rate, amount_mean.

    Works on payments that lack a column: each part falls back or is left out.
    """
    daily = daily_fraud_rate(payments).select(
        F.lit("day").alias("dimension"), F.date_format("day", "yyyy-MM-dd").alias("value"), "n", "fraud_rate", F.lit(None).cast("double").alias("amount_mean")
    )
    return daily.unionByName(top_rate_by_dimension(payments, min_count=min_count, top_n=top_n).drop("rank"))


def top_rate_by_key(payments: DataFrame, key: str, min_count: int, top_n: int, label: str = "is_fraud") -> DataFrame:
    """Key values with the highest fraud rate among those with at least ``min_count`` rows; null keys left out.

    Ties on the rate go to the smaller key. Empty when the key column is missing or no group qualifies.
    """
    if key not in payments.columns or label not in payments.columns:
        dtype = payments.schema[key].dataType.simpleString() if key in payments.columns else "string"
        return payments.sparkSession.createDataFrame([], f"{key} {dtype}, rank int, n bigint, fraud_rate double")
    groups = (
        payments.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), _rate(label).alias("fraud_rate"))
        .where(F.col("n") >= min_count)
    )
    # Top-n over the aggregated groups: Spark plans orderBy+limit as one TakeOrderedAndProject.
    top = groups.orderBy(F.col("fraud_rate").desc(), F.col(key).asc()).limit(top_n)
    order = Window.orderBy(F.col("fraud_rate").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int")).select(key, "rank", "n", "fraud_rate")


def rate_by_count_bin(payments: DataFrame, column: str = "tx_count_window", min_n: int = 2, label: str = "is_fraud") -> DataFrame:
    """Fraud rate per whole value of a count (truncated toward zero), bins with at least ``min_n`` rows."""
    return (
        payments.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"), _rate(label).alias("fraud_rate"))
        .where(F.col("n") >= min_n)
    )


def class_counts(payments: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = payments.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per class: the total is a window over a handful of rows.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))
