"""Groups of payers who are connected through the devices they pay with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import default_output


def _stored(links: DataFrame) -> DataFrame:
    """Written once to the shared folder, so that neither a lost executor nor the next round computes it again."""
    path = default_output(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _hang_up(links: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours on the least node among its neighbours and itself."""
    ends = links.unionByName(links.select(F.col("top").alias("node"), F.col("node").alias("top")))
    least = ends.groupBy("node").agg(F.least(F.col("node"), F.min("top")).alias("least"))
    return ends.where("top > node").join(least, "node").select(F.col("top").alias("node"), F.col("least").alias("top")).distinct()


def _gather_tops(links: DataFrame) -> DataFrame:
    """Where a node hangs on several others, hang them all on the least of these."""
    least = links.groupBy("node").agg(F.min("top").alias("least"))
    others = links.join(least, "node").where("top > least").select(F.col("top").alias("node"), F.col("least").alias("top"))
    return least.select("node", F.col("least").alias("top")).unionByName(others).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, top)`` with the least node that each one can reach over ``links(node, top)``; tops have no row.

    Two steps take turns until every node hangs directly on its group's least one. They
    shorten long chains by leaps, and a node with very many links is only ever aggregated or
    joined to a single row.
    """
    ordered = links.select(F.greatest("node", "top").alias("node"), F.least("node", "top").alias("top"))
    current, settled = _stored(ordered.where("node > top").distinct()), False
    while not settled:
        after = _stored(_gather_tops(_hang_up(current)))
        settled = after.count() == current.count() and after.subtract(current).isEmpty()
        current = after
    return current


def payer_groups(payments: DataFrame) -> DataFrame:
    """Each payer's group with its payers, payments and fraud rate; a group is named for its least payer.

    Payers are linked when they used the same device, and share a group when any chain of
    links joins them. A payer without links is a group alone. Payments without a device count
    but link nobody; those without a payer are left out.
    """
    known = payments.where("user_id IS NOT NULL")
    used = known.where("device_id IS NOT NULL").select("user_id", "device_id").distinct()
    first = used.groupBy("device_id").agg(F.min("user_id").alias("top"))  # one link per payer of a device, not one per pair
    tops = connected(used.join(first, "device_id").select(F.col("user_id").alias("node"), "top"))
    payers = known.groupBy("user_id").agg(F.count("*").alias("n"), F.count_if("is_fraud").alias("frauds"))
    members = payers.join(tops, F.col("user_id") == F.col("node"), "left").select("user_id", F.coalesce("top", "user_id").alias("group_id"), "n", "frauds")
    groups = members.groupBy("group_id").agg(F.count("*").alias("payers"), F.sum("n").alias("n"), (F.sum("frauds") / F.sum("n")).alias("fraud_rate"))
    return members.select("user_id", "group_id").join(groups, "group_id").select("user_id", "group_id", "payers", "n", "fraud_rate")
