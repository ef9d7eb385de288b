"""Tests that exact streaming jobs match their reference SQL regardless of batching or restarts."""

import pytest

from tests.support import StreamingSource, assert_matches_sql, stopping_at
from tillwatch.schemas import TOPICS
from tillwatch.sources.tables import Pace
from tillwatch.streaming import (
    alerts,
    end_to_end,
    features,
    inlet,
    scoring,
    services,
    snapshots,
    totals,
    velocity,
    verdicts,
)
from tillwatch.streaming import duckdb_sql as sql

STREAMED_TABLES = ("inlet_requests", *TOPICS)

# Maps each job to its reference query and a second-batch write at which to inject a failure.
JOBS = {
    alerts.alert_mails_stream: (sql.ALERT_MAILS, "outbox/batch=1"),
    alerts.flag_stored_fraud_stream: (sql.FLAGGED_STORE, "store/batch=1"),
    end_to_end.detect_fraud_end_to_end: (sql.SCORED_HISTORY, "history/batch=1"),
    features.derive_features_stream: (sql.DERIVED_FEATURES, "quarantine/batch=1"),
    inlet.ingest_requests_stream: (sql.INGESTED_HISTORY, "raw_messages/batch=1"),
    inlet.latest_transaction_stream: (sql.LATEST_DOCUMENT, "latest/version=1"),
    scoring.linear_score_stream: (sql.LIVE_LINEAR_SCORES, "scores/batch=1"),
    scoring.route_results_stream: (sql.ROUTED_RESULTS, "alerts/batch=1"),
    scoring.score_messages_stream: (sql.SCORED_RECORDS, "alert_messages/batch=1"),
    services.detect_fraud_through_topics: (
        sql.MAILED_HISTORY,
        "feature_messages/batch=1",
    ),
    snapshots.flag_latest_snapshot_stream: (
        sql.FLAGGED_SNAPSHOTS,
        "status/snapshots/batch=1",
    ),
    totals.hourly_alert_rate_stream: (sql.HOURLY_ALERT_RATES, "deliveries/batch=1"),
    totals.refresh_statistics_stream: (sql.REFRESHED_STATISTICS, "deliveries/batch=1"),
    velocity.card_velocity_stream: (sql.CURRENT_CARD_VELOCITY, "set_aside/batch=1"),
    verdicts.history_with_verdicts_stream: (
        sql.HISTORY_WITH_VERDICTS,
        "verdicts/batch=1",
    ),
    verdicts.match_requests_to_results_stream: (
        sql.MATCHED_REQUESTS,
        "matches/batch=1",
    ),
}

parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)


@parametrize_jobs
def test_matches_sql_in_single_batch(spark, medium_data, job):
    assert_matches_sql(job(spark, medium_data), JOBS[job][0], medium_data)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), JOBS[job][0], empty_data)


@parametrize_jobs
def test_matches_sql_with_out_of_order_input_and_restart(
    spark, awkward_data, tmp_path, job
):
    reference_sql, failure_point = JOBS[job]
    source = StreamingSource(awkward_data, tmp_path / "data", STREAMED_TABLES)

    def run():
        return job(spark, source.path, str(tmp_path / "out"), Pace(max_files=1))

    run().collect()
    source.deliver(files=2)
    with stopping_at(failure_point):
        run()
    source.deliver()
    assert_matches_sql(run(), reference_sql, awkward_data)


@pytest.mark.parametrize("ahead", ["inlet_requests", "result_messages"])
@pytest.mark.parametrize(
    "job",
    [
        verdicts.history_with_verdicts_stream,
        verdicts.match_requests_to_results_stream,
        snapshots.flag_latest_snapshot_stream,
    ],
)
def test_matches_sql_when_either_stream_arrives_first(
    spark, as_if_large, awkward_data, tmp_path, job, ahead
):
    source = StreamingSource(awkward_data, tmp_path / "data", STREAMED_TABLES, files=1)
    source.deliver(only=ahead)
    partial_df = job(spark, source.path, str(tmp_path / "out"))
    assert partial_df.isEmpty() == (ahead == "result_messages")
    source.deliver()
    assert_matches_sql(
        job(spark, source.path, str(tmp_path / "out")), JOBS[job][0], awkward_data
    )
