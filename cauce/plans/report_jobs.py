"""The payments analysis as one run, and the daily fraud CSV for dashboards.

The analysis types the whole payments table, profiles its quality, builds the
daily series and the category cuts, compares the fraud models on the time split,
and states the main findings. Every part is a Spark aggregate over the whole
table; only the small summaries (a few dozen rows) are combined into the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import fraud_cuts, profile
from cauce.plans import model_jobs
from cauce.plans.common import report, typed_payments
from cauce.plans.payments_jobs import payments_daily_fraud_rate
from cauce.session import default_output, materialize
from cauce.sources.files import write_single_csv

REPORT_SCHEMA = "section string, item string, metric string, value double, note string"


def daily_fraud_csv_export(spark: SparkSession, base: str, output_file: str | None = None) -> DataFrame:
    """Write day,n,fraud_rate (days as yyyy-MM-dd, in day order) as one CSV file; returns the written rows."""
    daily = payments_daily_fraud_rate(spark, base)
    target = output_file or f"{default_output(spark, 'daily_fraud')}/daily_fraud_rate.csv"
    rows = write_single_csv(daily, target, sort_by=["day"], options={"dateFormat": "yyyy-MM-dd"})
    report("daily_fraud_csv_export", output=target, rows=rows)
    return daily


def _rows(df: DataFrame, section: str, item: Column, metric: str, value: Column, note: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        (note if note is not None else F.lit(None)).cast("string").alias("note"),
    )


def payments_analysis_report(spark: SparkSession, base: str, trees: int = 300, min_count: int = 100, top_n: int = 15) -> DataFrame:
    """One long table (section, item, metric, value, note) with every part of the payments analysis.

    Sections: load (rows), quality (missing percent per column, duplicate event ids),
    daily (days, mean and highest daily fraud rate), categories (highest-rate value
    per dimension), classes (fraud share), models (ROC-AUC and average precision
    per model) and insights (short findings built from the parts).
    """
    typed = materialize(typed_payments(spark, base))
    parts = [_rows(typed.agg(F.count(F.lit(1)).alias("n")), "load", F.lit("payments"), "rows", F.col("n"))]

    # The summaries are small and read several times.
    missing = materialize(profile.missingness_profile(typed))
    parts.append(_rows(missing, "quality", F.col("column"), "pct_missing", F.col("pct_missing")))
    dup = profile.duplicate_rate(typed, "event_id")
    parts.append(_rows(dup, "quality", F.col("key_column"), "duplicate_pct", F.col("duplicate_pct")))

    daily = fraud_cuts.daily_fraud_rate(typed)
    daily_summary = materialize(
        daily.agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("fraud_rate").alias("mean_rate"),
            F.max_by(F.struct("fraud_rate", "day"), F.struct("fraud_rate", F.col("day"))).alias("top"),
        )
    )
    parts += [
        _rows(daily_summary, "daily", F.lit("all days"), "days", F.col("days")),
        _rows(daily_summary, "daily", F.lit("all days"), "mean_fraud_rate", F.col("mean_rate")),
        _rows(daily_summary, "daily", F.col("top.day"), "highest_fraud_rate", F.col("top.fraud_rate")),
    ]

    cuts = materialize(fraud_cuts.top_rate_by_dimension(typed, min_count=min_count, top_n=top_n))
    parts.append(
        _rows(cuts, "categories", F.concat_ws("=", "dimension", "value"), "fraud_rate", F.col("fraud_rate"), F.concat(F.lit("rank "), F.col("rank"), F.lit(", n "), F.col("n")))
    )
    classes = fraud_cuts.class_counts(typed)
    parts.append(_rows(classes, "classes", F.col("is_fraud"), "share", F.col("share"), F.concat(F.lit("n "), F.col("n"))))

    metrics, _ = model_jobs.training_run(spark, base, trees=trees)
    parts += [
        _rows(metrics, "models", F.col("model"), "roc_auc", F.col("roc_auc")),
        _rows(metrics, "models", F.col("model"), "pr_auc", F.col("pr_auc")),
    ]

    best = metrics.orderBy(F.col("pr_auc").desc(), F.col("model")).limit(1)
    top_cut = cuts.where(F.col("rank") == 1).orderBy(F.col("fraud_rate").desc(), F.col("dimension")).limit(1)
    most_missing = missing.where(F.col("pos") == 1)
    parts += [
        _rows(best, "insights", F.lit("best model"), "pr_auc", F.col("pr_auc"), F.concat(F.lit("best model by average precision: "), F.col("model"))),
        _rows(
            top_cut,
            "insights",
            F.lit("riskiest category value"),
            "fraud_rate",
            F.col("fraud_rate"),
            F.concat(F.lit("highest fraud rate: "), F.col("dimension"), F.lit(" = "), F.col("value")),
        ),
        _rows(
            most_missing,
            "insights",
            F.lit("most missing column"),
            "pct_missing",
            F.col("pct_missing"),
            F.concat(F.lit("column with most missing values: "), F.col("column")),
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
