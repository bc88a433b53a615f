"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.llm.batches import save


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Tie every node's neighbours on one side, and the node itself, to the least of them all."""
    near = _both_ways(links) if upward else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    tied = near.join(least, "a").where(F.col("b") > F.col("a") if upward else F.lit(True)).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        tied = tied.unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named for its least node.

    Alternates two local rewirings until nothing changes; each pass is a join and
    an aggregate, and the number of passes grows with the logarithm of the
    longest chain.
    """
    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = save(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while (now := state(current)) != before:
        before = now
        current = save(_star(_star(current, upward=True), upward=False), "links")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
