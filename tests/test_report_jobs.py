"""The daily CSV export read back against DuckDB, and the shape of the payments analysis report."""

import os

from pyspark.sql import functions as F

from cauce.plans import payments_jobs, report_jobs
from tests.oracle import assert_same, duck


def test_daily_csv_is_the_daily_series_in_day_order(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    target = f"{scratch}/daily.csv"
    rows = report_jobs.daily_fraud_csv_export(spark, base, output_file=target)
    expected = duck(base, payments_jobs.PAYMENTS_DAILY_FRAUD_RATE_SQL)
    assert_same(rows, expected)
    with open(target.removeprefix("file:"), encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert lines[0] == "day,n,fraud_rate"
    days = [line.split(",")[0] for line in lines[1:]]
    assert days == sorted(days) and len(days) == len(expected)
    written = spark.read.csv(target, header=True, schema="day date, n bigint, fraud_rate double")
    assert_same(written, expected)


def test_report_has_every_section_and_consistent_figures(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    report = report_jobs.payments_analysis_report(spark, base, trees=20).cache()
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections == {"load", "quality", "daily", "categories", "classes", "models", "insights"}
    rows = report.where((F.col("section") == "load") & (F.col("metric") == "rows")).first()["value"]
    assert rows == duck(base, "SELECT count(*) AS n FROM payments")["n"][0]
    models = {r["item"] for r in report.where(F.col("section") == "models").collect()}
    assert models == {"majority", "logistic", "forest"}
    majority_auc = report.where((F.col("item") == "majority") & (F.col("metric") == "roc_auc")).first()["value"]
    assert majority_auc == 0.5
    report.unpersist()
