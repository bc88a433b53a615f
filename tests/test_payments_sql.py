"""Payments jobs against their DuckDB statements over the same tables."""

import pytest

from cauce.plans import payments_jobs as pj
from tests.oracle import assert_same, duck

CASES = [
    (pj.payments_normalise, pj.PAYMENTS_NORMALISE_SQL),
    (pj.newest_payments, pj.NEWEST_PAYMENTS_SQL),
    (pj.payments_time_features, pj.PAYMENTS_TIME_FEATURES_SQL),
    (pj.payments_missingness_profile, pj.PAYMENTS_MISSINGNESS_PROFILE_SQL),
    (pj.payments_duplicate_rate, pj.PAYMENTS_DUPLICATE_RATE_SQL),
    (pj.payments_numeric_describe, pj.PAYMENTS_NUMERIC_DESCRIBE_SQL),
    (pj.payments_histograms, pj.PAYMENTS_HISTOGRAMS_SQL),
    (pj.payments_daily_fraud_rate, pj.PAYMENTS_DAILY_FRAUD_RATE_SQL),
    (pj.payments_top_rate_by_category, pj.PAYMENTS_TOP_RATE_BY_CATEGORY_SQL),
    (pj.payments_top_users_by_fraud, pj.PAYMENTS_TOP_USERS_BY_FRAUD_SQL),
    (pj.payments_top_fraud_reasons, pj.PAYMENTS_TOP_FRAUD_REASONS_SQL),
    (pj.fraud_rate_by_window_count, pj.FRAUD_RATE_BY_WINDOW_COUNT_SQL),
    (pj.payments_class_counts, pj.PAYMENTS_CLASS_COUNTS_SQL),
    (pj.user_rolling_24h_count, pj.USER_ROLLING_24H_COUNT_SQL),
    (pj.payments_user_velocity, pj.PAYMENTS_USER_VELOCITY_SQL),
    (pj.payments_user_amount_velocity, pj.PAYMENTS_USER_AMOUNT_VELOCITY_SQL),
    (pj.temporal_train_test_split, pj.TEMPORAL_TRAIN_TEST_SPLIT_SQL),
    (pj.risk_score_cumulative_counts, pj.RISK_SCORE_CUMULATIVE_COUNTS_SQL),
    (pj.risk_score_roc_auc, pj.RISK_SCORE_ROC_AUC_SQL),
    (pj.risk_score_average_precision, pj.RISK_SCORE_AVERAGE_PRECISION_SQL),
    (pj.risk_score_roc_curve, pj.RISK_SCORE_ROC_CURVE_SQL),
    (pj.risk_score_pr_curve, pj.RISK_SCORE_PR_CURVE_SQL),
    (pj.risk_score_confusion_matrix, pj.RISK_SCORE_CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    import os

    base = os.path.join(data_root, folder)
    result = job(spark, base)
    assert_same(result, duck(base, sql), rtol=1e-7, atol=1e-9)


def test_event_dedupe_keeps_the_latest_stage_of_each_event(spark, data_root):
    base = f"{data_root}/odd"
    kept = pj.payments_event_dedupe(spark, base).toPandas()
    stage = {"pending": 0, "approved": 1, "declined": 1, "refunded": 2, "chargeback": 2}
    versions = duck(base, "SELECT event_id, status FROM payments")
    latest = versions.assign(stage=versions.status.map(stage).fillna(-1)).groupby("event_id").stage.max()
    assert kept.event_id.is_unique and len(kept) == len(latest)
    assert (kept.set_index("event_id").status.map(stage).fillna(-1) == latest.loc[kept.event_id]).all()


def test_approximate_percentiles_are_near_the_exact_ones(spark, data_root):
    base = f"{data_root}/sf0.01"
    near, exact = pj.payments_approx_percentiles(spark, base).toPandas(), pj.payments_numeric_describe(spark, base).toPandas()
    shared = [c for c in near.columns if c in exact.columns and c.startswith("p")]
    joined = near.merge(exact, on="column", suffixes=("", "_exact"))
    assert shared and len(joined) == len(near) == 3
    for c in shared:
        assert (abs(joined[c] - joined[f"{c}_exact"]) <= 0.02 * joined[f"{c}_exact"].abs() + 1e-3).all()


def test_schema_preview_shows_typed_rows(spark, data_root, capsys):
    preview = pj.payments_schema_preview(spark, f"{data_root}/odd")
    assert 0 < preview.count() and "is_fraud" in capsys.readouterr().out


def test_stratified_split_keeps_the_fraud_share(spark, data_root):
    split = pj.stratified_split(spark, f"{data_root}/sf0.01").toPandas()
    parts = split.groupby("split").is_fraud.agg(["size", "mean"])
    assert parts["size"]["test"] == -(-len(split) // 5) and abs(parts["mean"]["test"] - parts["mean"]["train"]) < 1e-3
