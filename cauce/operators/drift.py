"""How far two sets of rows differ in each of their features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.ordering import global_running_sum


def _pairs(rows: DataFrame, features: list[str], kind: str) -> DataFrame:
    """How often each value of each feature occurs among the old and the new rows; nulls are left out."""
    pairs = ", ".join(f"{i}, '{c}', CAST(`{c}` AS {kind})" for i, c in enumerate(features))
    return (
        rows.select("_new", F.expr(f"stack({len(features)}, {pairs}) AS (_ord, feature, value)"))
        .where("value IS NOT NULL")
        .groupBy("_ord", "feature", "value")
        .agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new"))
    )


def _gap(old: Column, new: Column) -> Column:
    """Difference of two shares; null when either side has no value."""
    return F.abs(F.try_divide(old, F.col("old_n")) - F.try_divide(new, F.col("new_n")))


def feature_drift(old: DataFrame, new: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Per feature, the share of missing values in both parts and the distance of the others.

    Numbers: the greatest difference between the parts' shares of values up to any number
    (Kolmogorov-Smirnov). Categories: half the sum of the differences between the shares of
    each value. Both lie in 0..1 and are null where a part has no value at all.

    Values are counted first. Numbers are then summed along a range-partitioned order, so no
    task holds a whole feature; only tables with one row per feature are broadcast.
    """
    rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    features = [*numeric, *categorical]
    sides = {"old": ~F.col("_new"), "new": F.col("_new")}
    totals = rows.agg(
        *[F.count_if(is_side).alias(f"{side}_rows") for side, is_side in sides.items()],
        *[F.count_if(is_side & F.col(c).isNotNull()).alias(f"{side}_{i}") for i, c in enumerate(features) for side, is_side in sides.items()],
    )
    per_feature = [F.struct(F.lit(c).alias("feature"), F.col(f"old_{i}").alias("old_n"), F.col(f"new_{i}").alias("new_n")) for i, c in enumerate(features)]
    sizes = totals.select("old_rows", "new_rows", F.inline(F.array(*per_feature)))

    counts = _pairs(rows, numeric, "DOUBLE")
    lead = F.col("_ord") * F.lit(4.0) + F.atan("value")  # never falls along (feature, value)
    running = global_running_sum(counts, [F.col("_ord"), F.col("value")], lead, {"old_upto": F.col("old"), "new_upto": F.col("new")})
    earlier = Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy("_ord").agg(F.sum("old").alias("old"), F.sum("new").alias("new")).select(
        "_ord", *[F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"{side}_before") for side in sides]
    )
    numbers = (
        running.join(F.broadcast(before), "_ord")
        .join(F.broadcast(sizes), "feature")
        .groupBy("feature")
        .agg(F.max(_gap(F.col("old_upto") - F.col("old_before"), F.col("new_upto") - F.col("new_before"))).alias("distance"))
    )
    categories = _pairs(rows, categorical, "STRING").join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        F.least(F.sum(_gap(F.col("old"), F.col("new"))) / 2, F.lit(1.0)).alias("distance")
    )
    shares = [F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_n"), F.col(f"{side}_rows")).alias(name) for side, name in (("old", "missing_train"), ("new", "missing_test"))]
    return sizes.join(numbers.unionByName(categories), "feature", "left").select("feature", *shares, "distance")
