"""Tests that each exact batch job matches its reference SQL on typical, edge-case and empty data."""

import pytest

from tests.support import assert_matches_sql
from tillwatch.plans import (
    coding,
    evaluation,
    features,
    history,
    ingestion,
    investigations,
    messages,
    monitoring,
    reports,
    scoring,
)
from tillwatch.plans import duckdb_sql as sql

EXPECTED_SQL = {
    coding.build_coded_feature_table: sql.CODED_FEATURE_TABLE,
    coding.extend_label_encoders: sql.EXTENDED_ENCODERS,
    evaluation.accuracy_by_month_and_category: sql.ACCURACY_BY_MONTH_AND_CATEGORY,
    evaluation.auc_roc: sql.AREA_UNDER_ROC,
    evaluation.best_alert_threshold: sql.BEST_ALERT_THRESHOLDS,
    evaluation.cheapest_alert_threshold: sql.CHEAPEST_ALERT_THRESHOLDS,
    evaluation.probability_calibration: sql.CALIBRATION_BANDS,
    evaluation.classification_report: sql.CLASSIFICATION_REPORT,
    evaluation.compare_linear_models: sql.LINEAR_MODEL_COMPARISON,
    evaluation.challenge_served_model: sql.SERVED_MODEL_CHALLENGES,
    evaluation.confusion_matrix: sql.CONFUSION_MATRIX,
    evaluation.roc_curve: sql.ROC_CURVE,
    features.amount_stats: sql.AMOUNT_STATISTICS,
    features.build_feature_table: sql.FEATURE_TABLE,
    features.feature_matrix: sql.FEATURE_MATRIX,
    features.fit_label_encoders: sql.FITTED_ENCODERS,
    features.index_labels_by_frequency: sql.LABELS_BY_FREQUENCY,
    features.merchant_counts: sql.MERCHANT_COUNTS,
    features.point_in_time_features: sql.POINT_IN_TIME_FEATURES,
    features.card_velocity_features: sql.CARD_VELOCITY,
    features.scale_numeric_inputs: sql.SCALED_INPUTS,
    features.scoring_records: sql.SCORING_RECORDS,
    history.append_history: sql.APPENDED_HISTORY,
    history.latest_transaction_per_card: sql.LATEST_PER_CARD,
    history.upsert_history: sql.UPSERTED_HISTORY,
    ingestion.clean_transactions: sql.CLEAN_TRANSACTIONS,
    ingestion.column_quality_profile: sql.COLUMN_PROFILE,
    ingestion.load_transaction_csv: sql.LOADED_EXPORTS,
    ingestion.merge_exports_into_transactions: sql.MERGED_TRANSACTIONS,
    investigations.common_points_of_purchase: sql.COMMON_POINTS_OF_PURCHASE,
    investigations.daily_card_precision: sql.DAILY_CARD_PRECISION,
    investigations.fraud_episodes: sql.FRAUD_EPISODES,
    messages.decode_push_messages: sql.DECODED_MESSAGES,
    messages.readable_alerts: sql.READABLE_ALERTS,
    messages.rejected_requests: sql.REJECTED_REQUESTS,
    messages.unpack_feature_records: sql.UNPACKED_FEATURE_RECORDS,
    monitoring.live_feature_drift: sql.FEATURE_DRIFT,
    monitoring.live_input_stability: sql.INPUT_STABILITY,
    monitoring.topic_delivery_audit: sql.TOPIC_DELIVERIES,
    monitoring.training_serving_skew: sql.TRAINING_SERVING_SKEW,
    monitoring.unseen_labels: sql.UNSEEN_LABELS,
    reports.fraud_by_age_and_gender: sql.FRAUD_BY_AGE_AND_GENDER,
    reports.fraud_by_session_and_weekday: sql.FRAUD_BY_SESSION_AND_WEEKDAY,
    reports.fraud_only: sql.FRAUDULENT_TRANSACTIONS,
    reports.fraud_rate_by_flags: sql.FRAUD_RATE_BY_FLAGS,
    reports.state_summary: sql.STATE_SUMMARY,
    reports.top_fraud_merchants_per_state: sql.TOP_FRAUD_MERCHANTS,
    scoring.score_table_with_linear_models: sql.LINEAR_SCORES,
    scoring.score_table_with_trees: sql.TREE_SCORES,
    scoring.score_refused_messages: sql.REFUSED_MESSAGE_SCORES,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_data(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), EXPECTED_SQL[job], small_data)


@parametrize_jobs
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, as_if_large, awkward_data, job
):
    assert_matches_sql(job(spark, awkward_data), EXPECTED_SQL[job], awkward_data)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), EXPECTED_SQL[job], empty_data)
