"""Which records of a topic were taken already, as ranges of offsets.

Offsets of a topic follow each other, so however many records there are, a few
ranges per partition tell which were seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "topic string, partition int, first long, last long"
#: Offsets are first joined in blocks of this size, so that a large partition spreads over tasks.
BLOCK = 1 << 20


def merge_ranges(ranges: DataFrame, by: tuple[str, ...] = ("topic", "partition")) -> DataFrame:
    """Join ranges that overlap or follow each other without a gap."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.coalesce((F.col("first") > before + 1).cast("int"), F.lit(1)))
    numbered = starts.withColumn("_n", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_n")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges that the offsets of ``records`` fill."""
    single = records.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"), F.expr(f"offset div {BLOCK}").alias("_block"))
    return merge_ranges(merge_ranges(single, ("topic", "partition", "_block")).drop("_block"))


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the ranges."""
    seen = ranges.select(F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "first", "last")
    same = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
    return records.join(seen, same & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
