"""Typing and row selection for the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.functions.coerce import flag_from_bytes, nan_to_null, number_from_text

PAYMENT_COLUMNS = (
    "event_id", "event_ts", "user_id", "merchant_id", "payment_method", "currency", "device_id",
    "ip_address", "amount", "tx_count_window", "risk_score", "is_fraud", "fraud_reason", "status",
)
NUMERIC_MEASURES = ("amount", "tx_count_window", "risk_score")
CATEGORY_DIMENSIONS = ("merchant_id", "payment_method", "currency", "device_id", "ip_address", "fraud_reason")

# Lifecycle stage of a payment status: a later stage supersedes an earlier one.
STATUS_STAGE = {"pending": 0, "approved": 1, "declined": 1, "refunded": 2, "chargeback": 2}


def normalise_payments(raw: DataFrame) -> DataFrame:
    """Type the raw columns; one output row per input row, text columns untouched.

    amount: strict decimal text to double (junk, blanks, 'NaN' to null);
    tx_count_window: double; risk_score: NaN to null; is_fraud: bytes to boolean,
    unknown counted as false. A column that the table lacks is lacking in the
    result too: that is not the same as a column of nulls, and later steps fall back.
    """
    typed = {c: F.col(c) for c in PAYMENT_COLUMNS} | {
        "event_id": F.col("event_id").cast("bigint"),
        "event_ts": F.col("event_ts").cast("timestamp"),
        "user_id": F.col("user_id").cast("bigint"),
        "amount": number_from_text(F.col("amount").cast("string")),
        "tx_count_window": F.col("tx_count_window").cast("double"),
        "risk_score": nan_to_null(F.col("risk_score").cast("double")),
        "is_fraud": flag_from_bytes(F.col("is_fraud").cast("binary")),
    }
    return raw.select(*[typed[c].alias(c) for c in PAYMENT_COLUMNS if c in raw.columns])


def time_features(payments: DataFrame, ts: str = "event_ts") -> DataFrame:
    """UTC hour 0..23 and day of week with Monday 0; null when the time is null."""
    return payments.withColumn("hour", F.hour(ts)).withColumn("dow", F.weekday(ts))


def status_stage(status):
    expr = None
    for name, stage in STATUS_STAGE.items():
        expr = F.when(status == name, stage) if expr is None else expr.when(status == name, stage)
    return expr.otherwise(-1)


def current_versions(payments: DataFrame) -> DataFrame:
    """One row per event_id: the latest version of a re-sent event.

    A version supersedes another when its status is at a later lifecycle stage
    (pending < approved/declined < refunded/chargeback), then when its event time is
    later; exact copies collapse. A hash aggregate on event_id with map-side
    combining does the work, so a hot event id costs no more than any other.
    """
    others = [c for c in payments.columns if c != "event_id"]
    rank = F.struct(
        status_stage(F.col("status")).alias("stage"),
        F.coalesce(F.unix_micros("event_ts"), F.lit(-(2**62))).alias("t"),
        F.col("status").alias("s"),
    )
    latest = payments.groupBy("event_id").agg(F.max_by(F.struct(*others), rank).alias("_v"))
    return latest.select("event_id", *[F.col(f"_v.{c}").alias(c) for c in others]).select(*payments.columns)


def newest_rows(payments: DataFrame, n: int, ts: str = "event_ts") -> tuple[DataFrame, dict]:
    """The n newest rows by ``ts`` (nulls last), then event_id descending, then status.

    Hourly row counts (one small aggregate over the time column alone) locate the
    oldest hour that can still hold one of the n newest rows; only rows from that
    hour on enter the top-n sort, and the hour bound is pushed into the scan.
    Returns the rows and the counts {total, loaded}.
    """
    hour_us = 3_600 * 1_000_000
    hour = F.expr(f"div(unix_micros({ts}) - pmod(unix_micros({ts}), {hour_us}), {hour_us})")
    hourly = payments.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in hourly)
    order = [F.col(ts).desc_nulls_last(), F.col("event_id").desc_nulls_last(), F.col("status").asc_nulls_first()]
    threshold = None
    seen = 0
    for r in sorted((r for r in hourly if r["h"] is not None), key=lambda r: r["h"], reverse=True):
        seen += r["n"]
        if seen >= n:
            threshold = r["h"]
            break
    candidates = payments
    if threshold is not None:
        candidates = payments.where(F.col(ts) >= F.timestamp_micros(F.lit(threshold * hour_us)))
    rows = candidates.orderBy(*order).limit(n)
    return rows, {"total": total, "loaded": min(n, total)}
