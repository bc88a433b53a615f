"""Shared loading and reporting for jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from cauce.operators.payments import normalise_payments
from cauce.sources.tables import read_table


def report(job: str, **figures) -> dict:
    """Print the figures a job reports (counts, schema) as one JSON line and return them."""
    print(job, json.dumps(figures, default=str, sort_keys=True), flush=True)
    return figures


def typed_payments(spark: SparkSession, base: str) -> DataFrame:
    return normalise_payments(read_table(spark, base, "payments"))


# DuckDB form of the payments typing, shared by the reference SQL of the payments jobs.
TYPED_PAYMENTS_SQL = r"""
SELECT event_id, event_ts, user_id, merchant_id, payment_method, currency, device_id, ip_address,
  CASE WHEN regexp_full_match(regexp_replace(amount, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount,
  CAST(tx_count_window AS DOUBLE) AS tx_count_window,
  CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS risk_score,
  coalesce(regexp_matches(hex(is_fraud), '[1-9A-F]'), false) AS is_fraud,
  fraud_reason, status
FROM payments
"""
