"""What a payer's earlier payments said at the moment of each payment.

Only rows strictly earlier in time count, so nothing that came later, or at the same
instant, can leak into a feature. A window over a payer's whole history would put a
busy payer into one task. Here windows span one (payer, time bucket) each; what earlier
buckets add is carried forward from a table with one row per payer and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("n_before", "seconds_since_previous", "amount_mean_before", "device_new")


def with_payer_history(payments: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """event_id, user_id and event_ts of every row, with what the payer's earlier payments say.

    * ``n_before``: their number;
    * ``seconds_since_previous``: whole seconds since the latest, null without one;
    * ``amount_mean_before``: mean of their amounts, null without any;
    * ``device_new``: whether none of them came from this device, null without a device.

    All four are null for a row without a time. Rows without a payer count as one payer's.
    """
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(bucket_seconds * 1_000_000.0)).cast("long")
    rows = payments.select("event_id", "user_id", "event_ts", "amount", "device_id", F.unix_micros("event_ts").alias("_t"), bucket.alias("_b"))
    timed = rows.where("event_ts IS NOT NULL")
    before = Window.partitionBy("user_id", "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    within = timed.select("*", F.count("_t").over(before).alias("_n"), F.sum("amount").over(before).alias("_sum"), F.count("amount").over(before).alias("_amounts"), F.max("_t").over(before).alias("_last"))

    totals = timed.groupBy("user_id", "_b").agg(F.count("_t").alias("n"), F.sum("amount").alias("sum"), F.count("amount").alias("amounts"), F.max("_t").alias("last"))
    until = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col("user_id").alias("_u"), F.col("_b").alias("_ub"), *[agg(c).over(until).alias(f"_old_{c}") for agg, c in ((F.sum, "n"), (F.sum, "sum"), (F.sum, "amounts"), (F.max, "last"))])

    # A device is new until the payer's first payment from it is over.
    seen = timed.where("device_id IS NOT NULL").groupBy("user_id", "device_id", "_b").agg(F.min("_t").alias("_first"))
    known = F.lag("_b").over(Window.partitionBy("user_id", "device_id").orderBy("_b")).isNotNull()
    devices = seen.select(F.col("user_id").alias("_du"), F.col("device_id").alias("_d"), F.col("_b").alias("_db"), "_first", known.alias("_known"))

    joined = within.join(carried, F.col("user_id").eqNullSafe(F.col("_u")) & (F.col("_b") == F.col("_ub"))).join(
        devices, F.col("user_id").eqNullSafe(F.col("_du")) & (F.col("device_id") == F.col("_d")) & (F.col("_b") == F.col("_db")), "left"
    )

    def total(new: str, old: str):
        return F.coalesce(F.col(new), F.lit(0)) + F.coalesce(F.col(old), F.lit(0))

    since = F.col("_t") - F.coalesce("_last", "_old_last")
    known_rows = joined.select(
        "event_id",
        "user_id",
        "event_ts",
        total("_n", "_old_n").alias("n_before"),
        F.floor(since / F.lit(1_000_000)).cast("long").alias("seconds_since_previous"),
        F.when(total("_amounts", "_old_amounts") > 0, total("_sum", "_old_sum") / total("_amounts", "_old_amounts")).alias("amount_mean_before"),
        (~F.col("_known") & (F.col("_t") == F.col("_first"))).alias("device_new"),
    )
    return known_rows.unionByName(rows.where("event_ts IS NULL").select("event_id", "user_id", "event_ts"), allowMissingColumns=True)
