"""Catalog of all jobs in the library, grouped by pipeline stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.plans import (
    coding,
    estimates,
    evaluation,
    features,
    history,
    ingestion,
    investigations,
    messages,
    monitoring,
    reports,
    saved_models,
    scoring,
    training,
    tuning,
)
from tillwatch.streaming import (
    alerts,
    dedup,
    end_to_end,
    inlet,
    releases,
    services,
    serving,
    snapshots,
    totals,
    velocity,
    verdicts,
)
from tillwatch.streaming import features as live_features
from tillwatch.streaming import scoring as live_scoring

Job = Callable[..., DataFrame]

JOBS: dict[str, tuple[Job, ...]] = {
    "Load and clean": (
        ingestion.load_transaction_csv,
        ingestion.merge_exports_into_transactions,
        ingestion.clean_transactions,
        ingestion.column_quality_profile,
    ),
    "Derive features": (
        features.build_feature_table,
        features.feature_matrix,
        features.scoring_records,
        features.point_in_time_features,
        features.card_velocity_features,
        features.index_labels_by_frequency,
        coding.build_coded_feature_table,
        coding.code_exports,
        features.fit_label_encoders,
        coding.extend_label_encoders,
        features.scale_numeric_inputs,
        features.split_train_test,
        features.merchant_counts,
        features.amount_stats,
    ),
    "Train": (
        training.train_and_compare_models,
        training.random_forest_predictions,
        training.boosted_trees_predictions,
        training.linear_svm_predictions,
        training.logistic_regression_predictions,
        training.logistic_regression_fit,
        training.train_serving_model,
        training.forest_feature_importance,
        tuning.tune_logistic_regression,
        tuning.cross_validate_forest,
        tuning.backtest_by_month,
    ),
    "Score in batch": (
        scoring.score_table_with_trees,
        scoring.score_table_with_linear_models,
        scoring.score_with_foreign_model,
        scoring.score_refused_messages,
        scoring.explain_alerts,
    ),
    "Evaluate": (
        saved_models.evaluate_saved_models,
        saved_models.evaluate_models,
        evaluation.confusion_matrix,
        evaluation.classification_report,
        evaluation.accuracy_by_month_and_category,
        evaluation.auc_roc,
        evaluation.roc_curve,
        evaluation.best_alert_threshold,
        evaluation.cheapest_alert_threshold,
        evaluation.probability_calibration,
        evaluation.compare_linear_models,
        evaluation.challenge_served_model,
        estimates.approx_auc_by_month,
    ),
    "Serve": (
        end_to_end.detect_fraud_end_to_end,
        services.detect_fraud_through_topics,
        inlet.ingest_requests_stream,
        inlet.latest_transaction_stream,
        dedup.dedup_transactions_stream,
        live_features.derive_features_stream,
        live_scoring.score_messages_stream,
        live_scoring.linear_score_stream,
        live_scoring.route_results_stream,
        alerts.alert_mails_stream,
        alerts.flag_stored_fraud_stream,
        verdicts.history_with_verdicts_stream,
        snapshots.flag_latest_snapshot_stream,
        velocity.card_velocity_stream,
        serving.train_save_and_serve,
        serving.serve_saved_model,
        serving.swap_model_while_serving_stream,
        releases.refit_encoders_and_serve,
        releases.serve_release,
        totals.refresh_statistics_stream,
    ),
    "Keep the store and the archives": (
        history.append_history,
        history.upsert_history,
        history.latest_transaction_per_card,
        messages.decode_push_messages,
        messages.unpack_feature_records,
        messages.publish_transaction_messages,
        messages.publish_feature_messages,
        messages.rejected_requests,
        messages.readable_alerts,
    ),
    "Monitor": (
        monitoring.topic_delivery_audit,
        monitoring.unseen_labels,
        monitoring.training_serving_skew,
        monitoring.live_feature_drift,
        monitoring.live_input_stability,
        totals.hourly_alert_rate_stream,
        verdicts.match_requests_to_results_stream,
    ),
    "Report": (
        reports.fraud_only,
        reports.state_summary,
        totals.state_summary_from_files_stream,
        reports.fraud_rate_by_flags,
        reports.fraud_by_session_and_weekday,
        reports.fraud_by_age_and_gender,
        reports.top_fraud_merchants_per_state,
        estimates.approx_state_cardholders,
        estimates.approx_amount_quantiles,
        estimates.approx_heavy_merchants,
    ),
    "Investigate": (
        investigations.fraud_episodes,
        investigations.common_points_of_purchase,
        investigations.daily_card_precision,
    ),
}
