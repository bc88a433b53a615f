"""Payments jobs: typing, quality profiles, fraud-rate cuts, rolling counts and splits.

Each job takes the folder holding the tables and returns its result DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables;
the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import fraud_cuts, profile, ranking, rolling, splits
from cauce.operators.payments import (
    CATEGORY_DIMENSIONS,
    NUMERIC_MEASURES,
    PAYMENT_COLUMNS,
    current_versions,
    newest_rows,
    time_features,
)
from cauce.plans.common import TYPED_PAYMENTS_SQL, report, typed_payments
from cauce.sources.tables import read_table

def time_order():
    """Total order of the time split: time (nulls first), then event_id, then status."""
    return [F.col("event_ts").asc_nulls_first(), F.col("event_id").asc_nulls_first(), F.col("status").asc_nulls_first()]


def _typed_cte(body: str) -> str:
    return f"WITH p AS ({TYPED_PAYMENTS_SQL})\n{body}"


# ---------------------------------------------------------------- typing and loading

def payments_normalise(spark: SparkSession, base: str) -> DataFrame:
    """Raw payments typed: numbers from text, fraud flag from bytes, junk and NaN to null."""
    return typed_payments(spark, base)


PAYMENTS_NORMALISE_SQL = TYPED_PAYMENTS_SQL


def newest_payments(spark: SparkSession, base: str, n: int = 200_000) -> DataFrame:
    """The newest n raw payment rows, as the analysis loads them; reports total and loaded counts."""
    rows, counts = newest_rows(read_table(spark, base, "payments"), n)
    report("newest_payments", **counts)
    return rows


NEWEST_PAYMENTS_SQL = """
SELECT * FROM payments ORDER BY event_ts DESC NULLS LAST, event_id DESC, status ASC LIMIT 200000
"""


def payments_schema_preview(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Columns of the typed payments with Spark type names; the first rows are shown as well."""
    typed = typed_payments(spark, base)
    first = typed.limit(n).collect()
    report("payments_schema_preview", first_rows=[r.asDict() for r in first])
    return profile.schema_table(spark, typed)


def payments_event_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per payment event: its current version (latest lifecycle stage of its status)."""
    return current_versions(typed_payments(spark, base))


def payments_time_features(spark: SparkSession, base: str) -> DataFrame:
    """UTC hour and Monday-first weekday of each payment."""
    return time_features(typed_payments(spark, base)).select("event_id", "event_ts", "hour", "dow")


PAYMENTS_TIME_FEATURES_SQL = """
SELECT event_id, event_ts,
  CAST(hour(timezone('UTC', event_ts)) AS INTEGER) AS hour,
  CAST(isodow(timezone('UTC', event_ts)) - 1 AS INTEGER) AS dow
FROM payments
"""


# ---------------------------------------------------------------- quality profiles

def payments_missingness_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.missingness_profile(typed_payments(spark, base))


PAYMENTS_MISSINGNESS_PROFILE_SQL = _typed_cte(
    "SELECT CAST(row_number() OVER (ORDER BY pct_missing DESC, \"column\") AS INTEGER) AS pos, \"column\", pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", 100.0 * (count(*) - count({c})) / count(*) AS pct_missing FROM p" for c in PAYMENT_COLUMNS
    )
    + "\n) m"
)


def payments_duplicate_rate(spark: SparkSession, base: str, key: str = "event_id") -> DataFrame:
    return profile.duplicate_rate(read_table(spark, base, "payments"), key)


PAYMENTS_DUPLICATE_RATE_SQL = """
SELECT 'event_id' AS key_column, count(*) AS rows,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
  100.0 * (count(*) - count(DISTINCT event_id) - max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END)) / count(*) AS duplicate_pct
FROM payments
"""

_MEASURES_LONG = "\nUNION ALL\n".join(f"SELECT '{c}' AS \"column\", {c} AS value FROM p" for c in NUMERIC_MEASURES)


def payments_numeric_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.numeric_describe(typed_payments(spark, base), list(NUMERIC_MEASURES))


PAYMENTS_NUMERIC_DESCRIBE_SQL = _typed_cte(
    f""", v AS ({_MEASURES_LONG})
SELECT "column", count(value) AS count, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.01) AS p1, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.5) AS p50,
  quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99, max(value) AS max
FROM v GROUP BY "column"
"""
)


def payments_approx_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return profile.approx_percentiles(typed_payments(spark, base), list(NUMERIC_MEASURES))


def payments_histograms(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    return profile.histograms(typed_payments(spark, base), list(NUMERIC_MEASURES), bins)


PAYMENTS_HISTOGRAMS_SQL = _typed_cte(
    f""", v AS (SELECT * FROM ({_MEASURES_LONG}) WHERE value IS NOT NULL),
b AS (SELECT "column", min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 50 AS w FROM v GROUP BY "column"),
g AS (SELECT b.*, CAST(r.i AS INTEGER) AS bin FROM b, range(50) r(i) WHERE b.hi <> b.lo OR r.i = 0)
SELECT g."column", g.bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * g.w END AS lower,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin + 1) * g.w END AS upper,
  count(v.value) AS n
FROM g LEFT JOIN v ON v."column" = g."column" AND (
  g.hi = g.lo
  OR (g.bin < 49 AND v.value >= g.lo + g.bin * g.w AND v.value < g.lo + (g.bin + 1) * g.w)
  OR (g.bin = 49 AND v.value >= g.lo + 49 * g.w))
GROUP BY ALL
"""
)


# ---------------------------------------------------------------- fraud-rate cuts

def payments_daily_fraud_rate(spark: SparkSession, base: str) -> DataFrame:
    return fraud_cuts.daily_fraud_rate(typed_payments(spark, base))


PAYMENTS_DAILY_FRAUD_RATE_SQL = _typed_cte(
    """SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS n,
  avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS fraud_rate
FROM p WHERE event_ts IS NOT NULL GROUP BY 1
"""
)


def payments_top_rate_by_category(spark: SparkSession, base: str, min_count: int = 100, top_n: int = 15) -> DataFrame:
    return fraud_cuts.top_rate_by_dimension(typed_payments(spark, base), CATEGORY_DIMENSIONS, min_count, top_n)


PAYMENTS_TOP_RATE_BY_CATEGORY_SQL = _typed_cte(
    ", l AS ("
    + "\nUNION ALL\n".join(f"SELECT '{d}' AS dimension, {d} AS value, is_fraud, amount FROM p" for d in CATEGORY_DIMENSIONS)
    + """),
g AS (SELECT dimension, value, count(*) AS n, avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS fraud_rate,
        avg(amount) AS amount_mean
      FROM l WHERE value IS NOT NULL GROUP BY dimension, value HAVING count(*) >= 100),
r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY fraud_rate DESC, value ASC) AS rk FROM g)
SELECT dimension, value, CAST(rk AS INTEGER) AS rank, n, fraud_rate, amount_mean FROM r WHERE rk <= 15
"""
)


def payments_top_users_by_fraud(spark: SparkSession, base: str, min_count: int = 10, top_n: int = 5) -> DataFrame:
    return fraud_cuts.top_rate_by_key(typed_payments(spark, base), "user_id", min_count, top_n)


PAYMENTS_TOP_USERS_BY_FRAUD_SQL = _typed_cte(
    """, g AS (SELECT user_id, count(*) AS n, avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS fraud_rate
  FROM p WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 10)
SELECT user_id, CAST(row_number() OVER (ORDER BY fraud_rate DESC, user_id ASC) AS INTEGER) AS rank, n, fraud_rate
FROM g ORDER BY fraud_rate DESC, user_id ASC LIMIT 5
"""
)


def payments_top_fraud_reasons(spark: SparkSession, base: str, min_count: int = 10, top_n: int = 5) -> DataFrame:
    return fraud_cuts.top_rate_by_key(typed_payments(spark, base), "fraud_reason", min_count, top_n).select(
        "fraud_reason", "rank", "n", "fraud_rate"
    )


PAYMENTS_TOP_FRAUD_REASONS_SQL = _typed_cte(
    """, g AS (SELECT fraud_reason, count(*) AS n, avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS fraud_rate
  FROM p WHERE fraud_reason IS NOT NULL GROUP BY fraud_reason HAVING count(*) >= 10)
SELECT fraud_reason, CAST(row_number() OVER (ORDER BY fraud_rate DESC, fraud_reason ASC) AS INTEGER) AS rank, n, fraud_rate
FROM g ORDER BY fraud_rate DESC, fraud_reason ASC LIMIT 5
"""
)


def fraud_rate_by_window_count(spark: SparkSession, base: str) -> DataFrame:
    return fraud_cuts.rate_by_count_bin(typed_payments(spark, base), "tx_count_window", 2)


FRAUD_RATE_BY_WINDOW_COUNT_SQL = _typed_cte(
    """SELECT CAST(trunc(tx_count_window) AS INTEGER) AS bin, count(*) AS n,
  avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) AS fraud_rate
FROM p WHERE tx_count_window IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""
)


def payments_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return fraud_cuts.class_counts(typed_payments(spark, base))


PAYMENTS_CLASS_COUNTS_SQL = _typed_cte(
    "SELECT is_fraud, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM p GROUP BY is_fraud\n"
)


# ---------------------------------------------------------------- rolling counts and splits

def user_rolling_24h_count(spark: SparkSession, base: str) -> DataFrame:
    """Payments by the same payer in the 24 hours up to and including each payment."""
    raw = read_table(spark, base, "payments").select("event_id", "user_id", "event_ts")
    return rolling.trailing_count(raw, key="user_id", ts="event_ts", out="tx_count_24h", keep=["event_id", "user_id", "event_ts"])


USER_ROLLING_24H_COUNT_SQL = """
SELECT event_id, user_id, event_ts,
  count(*) OVER (PARTITION BY user_id ORDER BY event_ts
                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS tx_count_24h
FROM payments WHERE event_ts IS NOT NULL
"""


# Trailing windows of the payer velocity features: (column, window seconds, bucket seconds).
VELOCITY_WINDOWS = (("tx_count_1h", 3_600, 3_600), ("tx_count_24h", 86_400, 3_600), ("tx_count_7d", 604_800, 86_400))


def payments_user_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Payments by the same payer in the last hour, day and week up to and including each payment.

    Each count is a skew-safe trailing count (partitioned by payer and time bucket),
    so a payer with a large share of all payments is spread over many tasks.
    """
    rows = read_table(spark, base, "payments").select("event_id", "user_id", "event_ts")
    for out, window_seconds, bucket_seconds in VELOCITY_WINDOWS:
        rows = rolling.trailing_count(
            rows, key="user_id", ts="event_ts", out=out, window_seconds=window_seconds, bucket_seconds=bucket_seconds
        )
    return rows


PAYMENTS_USER_VELOCITY_SQL = """
SELECT event_id, user_id, event_ts,
  count(*) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 1 HOURS PRECEDING AND CURRENT ROW) AS tx_count_1h,
  count(*) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS tx_count_24h,
  count(*) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS tx_count_7d
FROM payments WHERE event_ts IS NOT NULL
"""


def payments_user_amount_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Sum of the payer's typed amounts in the last hour, day and week up to and including each payment.

    Missing or unparsable amounts add nothing. Same skew-safe bucketing as the counts.
    """
    rows = typed_payments(spark, base).select("event_id", "user_id", "event_ts", "amount")
    keep = ["event_id", "user_id", "event_ts", "amount"]
    for out, window_seconds, bucket_seconds in VELOCITY_WINDOWS:
        name = out.replace("tx_count", "amount_sum")
        rows = rolling.trailing_sum(
            rows, key="user_id", ts="event_ts", value="amount", out=name,
            window_seconds=window_seconds, bucket_seconds=bucket_seconds, keep=keep,
        )
        keep = keep + [name]
    return rows.drop("amount")


PAYMENTS_USER_AMOUNT_VELOCITY_SQL = _typed_cte(
    """SELECT event_id, user_id, event_ts,
  sum(coalesce(amount, 0)) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 1 HOURS PRECEDING AND CURRENT ROW) AS amount_sum_1h,
  sum(coalesce(amount, 0)) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS amount_sum_24h,
  sum(coalesce(amount, 0)) OVER (PARTITION BY user_id ORDER BY event_ts RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS amount_sum_7d
FROM p WHERE event_ts IS NOT NULL
"""
)


def with_temporal_split(typed: DataFrame) -> DataFrame:
    """Typed payments plus 'split': the earliest 80 % by (time nulls first, event_id, status) train.

    Payments without a time are spread by their event_id, below every time there is.
    """
    untimed = F.least(F.col("event_id").cast("double"), F.lit(4e18)) - F.lit(5e18)
    return splits.temporal_split(typed, time_order(), F.coalesce(F.unix_micros("event_ts").cast("double"), untimed))


def temporal_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return with_temporal_split(typed_payments(spark, base)).select("event_id", "event_ts", "status", "split")


TEMPORAL_SPLIT_SQL_BODY = """, r AS (
  SELECT p.*, row_number() OVER (ORDER BY event_ts ASC NULLS FIRST, event_id ASC NULLS FIRST, status ASC NULLS FIRST) AS rn,
         count(*) OVER () AS total
  FROM p),
s AS (SELECT r.*, CASE WHEN rn <= (4 * total) // 5 THEN 'train' ELSE 'test' END AS split FROM r)
"""

TEMPORAL_TRAIN_TEST_SPLIT_SQL = _typed_cte(TEMPORAL_SPLIT_SQL_BODY + "SELECT event_id, event_ts, status, split FROM s\n")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split that keeps the fraud share in both parts."""
    typed = typed_payments(spark, base)
    return splits.stratified_split(typed, "is_fraud", seed=42).select("event_id", "is_fraud", "split")


# ---------------------------------------------------------------- ranking quality of the upstream risk score

def _risk_counts(spark: SparkSession, base: str) -> DataFrame:
    return ranking.cumulative_counts(typed_payments(spark, base), "risk_score", "is_fraud")


def risk_score_cumulative_counts(spark: SparkSession, base: str) -> DataFrame:
    return _risk_counts(spark, base)


def risk_score_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return ranking.roc_auc(_risk_counts(spark, base))


def risk_score_average_precision(spark: SparkSession, base: str) -> DataFrame:
    return ranking.average_precision(_risk_counts(spark, base))


def risk_score_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return ranking.roc_curve(_risk_counts(spark, base))


def risk_score_pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return ranking.pr_curve(_risk_counts(spark, base))


def risk_score_confusion_matrix(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return ranking.confusion_matrix(typed_payments(spark, base), "risk_score", "is_fraud", threshold)


_RISK_COUNTS_BODY = """, s AS (
  SELECT risk_score AS score, sum(CASE WHEN is_fraud THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN is_fraud THEN 0 ELSE 1 END) AS neg
  FROM p WHERE risk_score IS NOT NULL GROUP BY risk_score),
c AS (
  SELECT score, pos, neg,
    sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
  FROM s),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM c)
"""

RISK_SCORE_CUMULATIVE_COUNTS_SQL = _typed_cte(_RISK_COUNTS_BODY + "SELECT score, pos, neg, tp, fp FROM c\n")

RISK_SCORE_ROC_AUC_SQL = _typed_cte(
    _RISK_COUNTS_BODY
    + """SELECT (SELECT P + N FROM t) AS n, (SELECT P FROM t) AS positives,
  CASE WHEN (SELECT P FROM t) > 0 AND (SELECT N FROM t) > 0
       THEN sum(neg * (tp - pos + 0.5 * pos)) / ((SELECT P FROM t) * (SELECT N FROM t)) END AS roc_auc
FROM c
"""
)

RISK_SCORE_AVERAGE_PRECISION_SQL = _typed_cte(
    _RISK_COUNTS_BODY
    + """SELECT (SELECT P + N FROM t) AS n, (SELECT P FROM t) AS positives,
  CASE WHEN (SELECT P FROM t) > 0 THEN sum(pos * (tp / (tp + fp))) / (SELECT P FROM t) END AS average_precision
FROM c
"""
)

RISK_SCORE_ROC_CURVE_SQL = _typed_cte(
    _RISK_COUNTS_BODY
    + """SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t WHERE P > 0 AND N > 0
UNION ALL
SELECT score, fp / N, tp / P FROM c, t WHERE P > 0 AND N > 0
"""
)

RISK_SCORE_PR_CURVE_SQL = _typed_cte(
    _RISK_COUNTS_BODY
    + """SELECT score AS threshold, tp / P AS recall, tp / (tp + fp) AS precision FROM c, t WHERE P > 0
UNION ALL
SELECT NULL::DOUBLE, 0.0, 1.0 FROM t WHERE P > 0
"""
)

RISK_SCORE_CONFUSION_MATRIX_SQL = _typed_cte(
    """, x AS (SELECT is_fraud AS actual, risk_score >= 0.5 AS predicted FROM p WHERE risk_score IS NOT NULL),
cells AS (SELECT a.actual, b.predicted FROM (VALUES (false), (true)) a(actual), (VALUES (false), (true)) b(predicted)),
tab AS (SELECT cells.actual, cells.predicted, count(x.actual) AS n FROM cells
        LEFT JOIN x ON x.actual = cells.actual AND x.predicted = cells.predicted GROUP BY ALL),
m AS (SELECT sum(CASE WHEN actual AND predicted THEN n END) AS tp, sum(CASE WHEN NOT actual AND predicted THEN n END) AS fp,
             sum(CASE WHEN actual AND NOT predicted THEN n END) AS fn FROM tab),
pr AS (SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM m)
SELECT tab.actual, tab.predicted, tab.n, pr.precision, pr.recall,
  CASE WHEN pr.precision + pr.recall > 0 THEN 2 * pr.precision * pr.recall / (pr.precision + pr.recall) END AS f1
FROM tab, pr
"""
)
