"""Exact positions and running totals over a global order, without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead each row gets a bucket: a step function of a numeric leading key whose
steps are approximate quantiles of that key, computed by one sketch aggregate and
fixed as literals in the plan. Buckets are contiguous in the order, so each bucket
numbers (or sums) its own rows in a partitioned window, and per-bucket totals --
one tiny row per bucket -- give the offsets through a broadcast join. Because
the bucket is a pure function of the row, every branch of the plan and every
retried task sees the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.session import shuffle_partitions

_BUCKET = "_cauce_bucket"
_OFFSET = "_cauce_offset"
#: Below this many rows an exact order of all is cheap.
FEW_ROWS = 100_000


def _search(x: Column, bounds: list[float], lo: int, hi: int) -> Column:
    """Bucket index in [lo, hi]: bucket i holds bounds[i-1] <= x < bounds[i]; a balanced comparison tree."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(x < F.lit(bounds[mid - 1]), _search(x, bounds, lo, mid - 1)).otherwise(_search(x, bounds, mid, hi))


def quantile_bucket(df: DataFrame, lead: Column, num_buckets: int | None = None, accuracy: int = 10_000) -> Column:
    """A bucket index that never decreases as ``lead`` grows; null leads take bucket 0.

    The bounds are approximate quantiles of ``lead`` (one aggregate pass, a few
    hundred numbers at most, read once), so buckets hold similar row counts unless
    one key value alone is heavy.
    """
    k = num_buckets or shuffle_partitions(df.sparkSession)
    x = lead.cast("double")
    if k <= 1:
        return F.lit(0)
    qs = [i / k for i in range(1, k)]
    row = df.select(x.alias("_lead")).agg(F.percentile_approx("_lead", qs, accuracy).alias("b")).first()
    bounds = sorted(set(b for b in (row["b"] or []) if b is not None))
    if not bounds:
        return F.lit(0)
    return F.when(x.isNull(), F.lit(0)).otherwise(_search(x, bounds, 0, len(bounds)) + 1)


def rank_bounds(df: DataFrame, values: dict[str, Column], quantiles: list[float], accuracy: int = 10_000) -> dict[str, list[tuple[float, float]]]:
    """For each named value, a lower and an upper bound of what stands at each quantile (ascending).

    One pass of sketches for all of them. The bounds lie ten times the sketch's
    rank error to either side, so the exact quantile is between them, and only the
    rows there need an exact order. Values that fewer than ``FEW_ROWS`` rows have get no bounds.
    """
    margin = 10 / accuracy
    qs = [min(max(q + side, 0.0), 1.0) for q in sorted(quantiles) for side in (-margin, margin)]
    known = {n: F.when(~F.isnan(v.cast("double")), v.cast("double")) for n, v in values.items()}
    row = df.select(*[v.alias(n) for n, v in known.items()]).agg(
        *[F.count(n).alias(f"_n_{n}") for n in known], *[F.percentile_approx(n, qs, accuracy).alias(f"_b_{n}") for n in known]
    ).first()
    return {n: list(zip(row[f"_b_{n}"][::2], row[f"_b_{n}"][1::2], strict=True)) for n in known if row[f"_n_{n}"] >= FEW_ROWS}


def _offsets(totals: DataFrame, names: list[str]) -> DataFrame:
    """Exclusive prefix sums of per-bucket totals; one row per bucket."""
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_BUCKET, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_off_{n}") for n in names])


def global_position(df: DataFrame, order: list[Column], lead: Column, out: str = "pos", num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based place of each row in ``order``.

    ``lead`` is a numeric expression that never decreases along ``order`` (its
    first key, or an order-preserving encoding of the first keys). Rows tied on
    the whole order take consecutive places in arbitrary order, so the order
    should end with enough columns to make ties identical rows.
    """
    bucket = quantile_bucket(df, lead, num_buckets)
    tagged = df.withColumn(_BUCKET, bucket)
    numbered = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order)) - 1)
    totals = tagged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("n"))
    return (
        numbered.join(F.broadcast(_offsets(totals, ["n"])), _BUCKET)
        .withColumn(out, F.col("_off_n") + F.col("_local"))
        .drop(_BUCKET, "_local", "_off_n")
    )


def global_running_sum(
    df: DataFrame, order: list[Column], lead: Column, sums: dict[str, Column], num_buckets: int | None = None
) -> DataFrame:
    """Add one column per entry of ``sums``: the total of that value over all rows up to and including this one."""
    bucket = quantile_bucket(df, lead, num_buckets)
    tagged = df.withColumn(_BUCKET, bucket)
    upto = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(v).over(upto).alias(f"_local_{n}") for n, v in sums.items()])
    totals = tagged.groupBy(_BUCKET).agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    joined = local.join(F.broadcast(_offsets(totals, list(sums))), _BUCKET)
    for n in sums:
        joined = joined.withColumn(n, F.col(f"_local_{n}") + F.col(f"_off_{n}"))
    return joined.drop(_BUCKET, *[f"_local_{n}" for n in sums], *[f"_off_{n}" for n in sums])
