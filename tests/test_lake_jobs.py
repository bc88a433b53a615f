"""Lake jobs: broken and repeated runs, text in many forms, and what a payer's earlier payments say."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from cauce.functions.coerce import instant_from_text
from cauce.operators.fraud_cuts import daily_and_category_cuts
from cauce.operators.history import with_payer_history
from cauce.operators.payments import normalise_payments
from cauce.plans.governance_jobs import RISK_ALERT_ASSESSMENTS_SQL, risk_alert_assessments


def test_unassessed_alerts_get_a_table_of_their_own(spark, data_root, scratch):
    alerts = risk_alert_assessments(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/due")
    assert 0 < spark.read.parquet(f"{scratch}/due").count() == alerts.where("assessed_at IS NULL").count() < alerts.count()


def test_only_strictly_earlier_payments_count(spark):
    # Made-up payments around an hour's end: a re-sent copy at one instant, a new device at that instant, gaps of days.
    def at(seconds):
        return datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(seconds=seconds)

    rows = [(1, 7, at(3599.5), 10.0, "a"), (2, 7, at(3600.2), None, "b"), (2, 7, at(3600.2), 4.0, "b"), (3, 7, at(3600.9), 6.0, "b"), (4, 7, at(400_000), 1.0, None), (5, 7, None, 1.0, "c"), (6, None, at(5), 1.0, "a"), (7, None, at(9), 1.0, "a")]
    frame = spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp, amount double, device_id string")
    got = sorted((r.event_id, r.n_before, r.seconds_since_previous, r.amount_mean_before, r.device_new) for r in with_payer_history(frame).collect() if r.event_id != 5)
    assert got == [(1, 0, None, None, True), (2, 1, 0, 10.0, True), (2, 1, 0, 10.0, True), (3, 3, 0, 7.0, False), (4, 4, 396399, 20 / 3, None), (6, 0, None, None, True), (7, 1, 4, 1.0, False)]
    assert tuple(with_payer_history(frame).where("event_id = 5").first())[2:] == (None,) * 5


def test_times_from_text(spark):
    same = ["2025-03-01T10:00:00Z", "2025-03-01 10:00", "2025-03-01T12:00:00+02:00", "2025-03-01T04:30:00.000-0530", " 2025-03-01 10:00:00.000000 "]
    bad = ["sin fecha", "", None, "2025-02-30", "2025-03-01T25:00:00", "10:00", "2025-03-01T10", "2025-03-01Z"]
    rows = spark.createDataFrame([(t,) for t in [*same, "2025-03-01", *bad]], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        seconds = [r[0] for r in rows.select(F.unix_seconds(instant_from_text(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == [1740823200] * len(same) + [1740787200] + [None] * len(bad)


def test_cuts_without_any_column_they_use(spark, data_root):
    typed = normalise_payments(spark.read.parquet(os.path.join(data_root, "odd", "payments.parquet")))
    assert daily_and_category_cuts(typed.drop("event_ts", "is_fraud")).count() == 0
    without = daily_and_category_cuts(typed.drop("merchant_id", "amount"), min_count=1)
    assert without.where("dimension = 'merchant_id' OR amount_mean <> n").count() == 0 < without.count()
