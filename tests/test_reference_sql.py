"""Each SQL-checkable job against its DuckDB reference SQL on the same tables."""

import pytest

from riskloom.plans import (decisions, decisions_sql, investigations, investigations_sql, models, models_sql, requests, requests_sql, streams,
                            transactions, transactions_sql)
from tests.compare import assert_same, duck

CASES = [
    (transactions, transactions_sql, "transaction_ingest"),
    (transactions, transactions_sql, "clean_amount"),
    (transactions, transactions_sql, "feature_build"),
    (transactions, transactions_sql, "calendar_features"),
    (transactions, transactions_sql, "velocity_features"),
    (transactions, transactions_sql, "amount_deviation"),
    (transactions, transactions_sql, "merchant_amount_deviation"),
    (transactions, transactions_sql, "geo_features"),
    (transactions, transactions_sql, "merchant_novelty"),
    (transactions, transactions_sql, "time_gap_features"),
    (transactions, transactions_sql, "feature_matrix"),
    (transactions, transactions_sql, "customer_amount_stats"),
    (transactions, transactions_sql, "merchant_amount_stats"),
    (transactions, transactions_sql, "pair_counts"),
    (transactions, transactions_sql, "label_prevalence"),
    (transactions, transactions_sql, "labelled_rows"),
    (transactions, transactions_sql, "hourly_volume"),
    (transactions, transactions_sql, "fraud_rate_by_category"),
    (transactions, transactions_sql, "merchant_fraud_summary"),
    (transactions, transactions_sql, "rule_flags"),
    (transactions, transactions_sql, "ensemble_score"),
    (transactions, transactions_sql, "rule_scoring"),
    (transactions, transactions_sql, "decision_tiers"),
    (transactions, transactions_sql, "threshold_sweep"),
    (transactions, transactions_sql, "best_threshold"),
    (decisions, decisions_sql, "decision_counts"),
    (decisions, decisions_sql, "daily_kpis"),
    (decisions, decisions_sql, "latest_feed"),
    (decisions, decisions_sql, "top_flagged_categories"),
    (decisions, decisions_sql, "booster_only_decision"),
    (decisions, decisions_sql, "customer_risk_summary"),
    (decisions, decisions_sql, "rule_hit_summary"),
    (decisions, decisions_sql, "score_histogram"),
    (decisions, decisions_sql, "roc_auc"),
    (decisions, decisions_sql, "average_precision"),
    (decisions, decisions_sql, "confusion_matrix"),
    (decisions, decisions_sql, "false_positive_rate"),
    (decisions, decisions_sql, "roc_curve"),
    (decisions, decisions_sql, "pr_curve"),
    (decisions, decisions_sql, "eval_metrics"),
    (decisions, decisions_sql, "threshold_calibration"),
    (requests, requests_sql, "validate_requests"),
    (requests, requests_sql, "request_defaults"),
    (requests, requests_sql, "score_scrub"),
    (requests, requests_sql, "request_scoring"),
    (requests, requests_sql, "quarantine_summary"),
    (streams, requests_sql, "stream_request_scoring"),
    (streams, requests_sql, "stream_decision_counters"),
    (streams, requests_sql, "stream_latest_feed"),
    (investigations, investigations_sql, "compromised_merchants"),
    (investigations, investigations_sql, "fraud_episodes"),
    (investigations, investigations_sql, "feature_drift"),
    (investigations, investigations_sql, "fraud_loss_report"),
    (investigations, investigations_sql, "review_queue"),
    (investigations, investigations_sql, "rule_impact"),
    (investigations, investigations_sql, "landing_quality"),
    (models, models_sql, "customer_profiles"),
    (models, models_sql, "standardize"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, module, sql_module, name, folder):
    from tests.conftest import data_root
    import os
    base = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, base)
    sql = getattr(sql_module, name.upper() + "_SQL")
    assert_same(df, duck(base), sql)


def test_feature_chunks_do_not_change_results(spark):
    """Shorter window chunks (more context copies) give the same feature table."""
    import os
    from riskloom.operators.current import clean_transactions
    from riskloom.operators.features import build_features
    from riskloom.operators.features_sql import FEATURE_TABLE_SQL
    from riskloom.sources.tables import read_landed_transactions
    from tests.conftest import data_root
    base = os.path.join(data_root(), "sf0.01")
    clean = clean_transactions(read_landed_transactions(spark, os.path.join(base, "card_txns.parquet")))
    assert_same(build_features(clean, max_broadcast_rows=0, chunk_seconds=3 * 3600), duck(base), FEATURE_TABLE_SQL)
