"""Data-quality profiles: missing values, duplicates, distributions and schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.ordering import global_running_sum, rank_bounds
from cauce.session import materialize

DESCRIBE_QUANTILES = (("p1", 0.01), ("p5", 0.05), ("p50", 0.50), ("p95", 0.95), ("p99", 0.99))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missingness_profile(df: DataFrame) -> DataFrame:
    """Percent of null (or NaN) values per column, most missing first; one scan for all columns."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.when(_missing(df, n), 1).otherwise(0)).alias(f"_m{i}") for i, n in enumerate(names)],
    )
    pairs = ", ".join(f"'{n}', _m{i}" for i, n in enumerate(names))
    long = counts.select("_rows", F.expr(f"stack({len(names)}, {pairs}) AS (column, missing)"))
    # One row per column: the ordering window runs over a handful of rows.
    order = Window.orderBy(F.col("pct_missing").desc(), F.col("column").asc())
    return (
        long.select(
            "column",
            F.when(F.col("_rows") > 0, F.col("missing") * 100.0 / F.col("_rows")).alias("pct_missing"),
        )
        .withColumn("pos", F.row_number().over(order).cast("int"))
        .select("pos", "column", "pct_missing")
    )


def duplicate_rate(df: DataFrame, key: str) -> DataFrame:
    """Share of rows whose key already occurred, in percent; null counts as one key value."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))).alias("distinct_keys"),
    ).select(
        F.lit(key).alias("key_column"),
        F.col("rows"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys"),
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("distinct_keys")) * 100.0 / F.col("rows")).alias("duplicate_pct"),
    )


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) pairs of the non-null, non-NaN values of the given columns, as double."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    return df.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column, value)")).where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def _near_ranks(df: DataFrame, columns: list[str], bounds: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """The columns as double, each value outside its column's bounds moved to the next one, which keeps the others' ranks."""
    out = []
    for c in columns:
        v = F.col(c).cast("double")
        if c in bounds:
            below, moved = bounds[c][0][0], F.when(v.isNull() | F.isnan(v), None)
            for lo, hi in bounds[c]:
                moved, below = moved.when(v < lo, F.lit(below)).when(v <= hi, v), hi
            v = moved.otherwise(F.lit(below))
        out.append(v.alias(c))
    return df.select(*out)


def exact_percentiles(df: DataFrame, columns: list[str], quantiles=DESCRIBE_QUANTILES) -> DataFrame:
    """Exact percentiles with linear interpolation (the value at 0-based rank q*(n-1)), all columns in one plan.

    In a large table only the values near a percentile are told apart; the others
    count as the bound next to them, so few distinct values are left to order. Values are counted per (column, distinct value); running counts in (column,
    value) order give each distinct value its span of ranks, and the two ranks
    around each target are looked up by a join with a tiny broadcast table (one
    row per column and quantile). The running counts come from a range-partitioned
    numbering whose bucket key, ``ordinal * 4 + atan(value)``, never decreases
    along the order, so no task ever holds all values of a column. The branches
    share one shuffle of the per-value counts (Spark reuses the identical exchange).
    """
    spark = df.sparkSession
    ordinal = {c: i for i, c in enumerate(columns)}
    bounds = rank_bounds(df, {c: F.col(c) for c in columns}, [q for _, q in quantiles])
    per_value = (
        _long_values(_near_ranks(df, columns, bounds), columns)
        .withColumn("_ord", F.create_map(*[x for c, i in ordinal.items() for x in (F.lit(c), F.lit(i))])[F.col("column")])
        .groupBy("column", "_ord", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    if bounds:  # few values of many rows: the steps below need not count them again
        per_value = materialize(per_value)
    lead = F.col("_ord").cast("double") * F.lit(4.0) + F.atan(F.col("value"))
    # One row per column, then per (column, quantile): both are broadcast.
    n = per_value.groupBy("column", "_ord").agg(F.sum("cnt").alias("n"))
    earlier = Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    starts = n.select(F.col("column").alias("_c"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    running = global_running_sum(per_value, [F.col("_ord"), F.col("value")], lead, {"_cum": F.col("cnt")})
    spans = running.join(F.broadcast(starts), F.col("column") == F.col("_c")).select(
        "column", "value", (F.col("_cum") - F.col("_base") - F.col("cnt")).alias("_from"), (F.col("_cum") - F.col("_base")).alias("_to")
    )
    qs = spark.createDataFrame([(name, float(q)) for name, q in quantiles], "q_name string, q double")
    targets = (
        n.crossJoin(F.broadcast(qs))
        .withColumn("_h", F.col("q") * (F.col("n") - 1))
        .withColumn("_lo", F.floor("_h").cast("long"))
        .withColumn("_hi", F.ceil("_h").cast("long"))
        .withColumn("_frac", F.col("_h") - F.col("_lo"))
        .select(F.col("column").alias("_col"), "q_name", "_lo", "_hi", "_frac")
    )

    def in_span(rank: str) -> Column:
        return (F.col("column") == F.col("_col")) & (F.col(rank) >= F.col("_from")) & (F.col(rank) < F.col("_to"))

    lo = spans.join(F.broadcast(targets), in_span("_lo")).select("column", "q_name", "_frac", F.col("value").alias("v_lo"))
    hi = spans.join(F.broadcast(targets.select("_col", "q_name", "_hi")), in_span("_hi")).select(
        "column", "q_name", F.col("value").alias("v_hi")
    )
    values = lo.join(hi, ["column", "q_name"]).select(
        "column", "q_name", (F.col("v_lo") + F.col("_frac") * (F.col("v_hi") - F.col("v_lo"))).alias("v")
    )
    return values.groupBy("column").pivot("q_name", [name for name, _ in quantiles]).agg(F.first("v"))


def numeric_describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std (null below two values), min, exact p1..p99 and max per column."""
    stats = (
        _long_values(df, columns)
        .groupBy("column")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    pct = exact_percentiles(df, columns)
    return (
        names.join(stats, "column", "left")
        .join(pct, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min",
            *[F.col(name).cast("double").alias(name) for name, _ in DESCRIBE_QUANTILES],
            "max",
        )
    )


def approx_percentiles(df: DataFrame, columns: list[str], accuracy: int = 10_000, quantiles=DESCRIBE_QUANTILES) -> DataFrame:
    """Percentiles from mergeable sketches: rank error at most count/accuracy, exact count; one pass."""
    qs = [q for _, q in quantiles]
    parts = []
    for c in columns:
        v = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        parts += [F.count(v).alias(f"_n_{c}"), F.percentile_approx(v, qs, accuracy).alias(f"_p_{c}")]
    row = df.agg(*parts)
    per_col = [
        row.select(
            F.lit(c).alias("column"),
            F.col(f"_n_{c}").alias("count"),
            *[F.col(f"_p_{c}")[i].alias(name) for i, (name, _) in enumerate(quantiles)],
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, per_col)


def histograms(df: DataFrame, columns: list[str], bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max per column; the maximum falls in the last bin.

    Bin i holds lo+i*w <= x < lo+(i+1)*w. Every bin appears, empty ones with n 0;
    a constant column gives a single bin 0; a column without values gives no rows.
    """
    spark = df.sparkSession
    long = _long_values(df, columns)
    bounds = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins
    )
    # bounds has one row per column: broadcast it onto the values.
    x, lo, hi, w = F.col("value"), F.col("lo"), F.col("hi"), F.col("w")
    guess = F.floor((x - lo) / w).cast("int")
    fixed = (
        F.when(x < lo + guess * w, guess - 1)
        .when(x >= lo + (guess + 1) * w, guess + 1)
        .otherwise(guess)
    )
    bin_of = F.when(hi == lo, F.lit(0)).when(x >= hi, F.lit(bins - 1)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = long.join(F.broadcast(bounds), "column").select("column", bin_of.alias("bin")).groupBy("column", "bin").count()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    all_bins = bounds.crossJoin(F.broadcast(grid)).where((F.col("hi") != F.col("lo")) | (F.col("bin") == 0))
    return (
        all_bins.join(counts, ["column", "bin"], "left")
        .select(
            "column",
            "bin",
            F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
            F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"),
        )
    )


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The frame's columns in order: 1-based position, name, Spark type name and declared nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "pos int, name string, type string, nullable boolean")
