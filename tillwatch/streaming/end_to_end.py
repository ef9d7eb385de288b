"""Run the full online pipeline as a single job, without intermediate topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR
from tillwatch.models.trees import TreeModel
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.features import serving_rejection_reason, with_serving_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA
from tillwatch.sinks.messages import (
    to_emails,
    to_messages,
    feature_record,
    to_json_object,
)
from tillwatch.sinks.tables import append_tables
from tillwatch.sources.messages import TRANSACTION_PAYLOAD_SCHEMA, with_parsed_times
from tillwatch.sources.requests import (
    get_accepted_documents,
    parse_requests,
    get_rejected_requests,
)
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.features import load_serving_artifacts
from tillwatch.streaming.stores import FlaggedHistoryStore, LatestDocumentStore
from tillwatch.workspace import resolve_output_folder

SCORED_DOCUMENT_SCHEMA = {
    **DOCUMENT_SCHEMA,
    "margin": "double",
    "predictions": "int",
    "alerted": "boolean",
}


def detect_fraud_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    release_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Ingest payment requests, derive features, score, publish results, alert, and flag the history.

    Loads the model, encoders and statistics from ``release_dir``, falling back to ``data_dir``. Writes
    ``rejected`` and ``unscorable`` requests with a reason, the ``result_messages`` topic, one ``outbox``
    email per fraud prediction, ``history`` and ``latest``. Returns the history, in which a fraud
    prediction flags every request with the same transaction number, regardless of arrival order.
    """
    model = TreeModel.stored(spark, release_dir or data_dir)
    folder = resolve_output_folder(spark, output_dir)
    statistics, encoders = load_serving_artifacts(spark, data_dir, folder, release_dir)
    history_store = FlaggedHistoryStore(spark, folder, SCORED_DOCUMENT_SCHEMA)
    latest_store = LatestDocumentStore(spark, f"{folder}/latest")

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with (
            cached(parsed),
            cached(_score(parsed, statistics, encoders, model, as_of_year)) as scored,
        ):
            fraud_df = scored.where("alerted")
            has_score = F.col("reason").isNull()
            outputs = {
                "rejected": get_rejected_requests(parsed),
                "unscorable": scored.where(~has_score).select(
                    *REQUEST_SCHEMA, "reason"
                ),
                "result_messages": _to_result_messages(scored.where(has_score)),
                "outbox": to_emails(_to_result_messages(fraud_df), F.col("data")),
            }
            run_concurrently(
                spark,
                lambda: append_tables(folder, batch_id, **outputs),
                lambda: latest_store.offer(
                    history_store.update(scored, fraud_df, batch_id), batch_id
                ),
            )

    requests = stream_table(spark, data_dir, "inlet_requests", pace)
    await_queries(
        start_foreach_batch(
            parse_requests(requests, TRANSACTION_PAYLOAD_SCHEMA),
            process_batch,
            folder,
            pace,
        )
    )
    return history_store.read().select(
        "request_id",
        "trans_num",
        "trans_session",
        "margin",
        "predictions",
        "alerted",
        "is_fraud",
    )


def _score(
    parsed: DataFrame,
    statistics: FeatureStatistics,
    encoders: LabelCodes,
    model: TreeModel,
    as_of_year: int,
) -> DataFrame:
    """Return accepted documents with their score and JSON ``result``, or a ``reason`` if unscorable."""
    documents = get_accepted_documents(parsed).withColumn(
        "document", F.struct(*DOCUMENT_SCHEMA)
    )
    payments = with_parsed_times(documents)
    features = with_serving_features(
        payments, statistics, encoders, "request_id", as_of_year
    )
    scored = model.score(features.withColumn("reason", serving_rejection_reason()))
    prediction_cols = {
        "margin": F.col("margin"),
        "predictions": F.col("predictions"),
        "result": to_json_object(
            [*feature_record(), "time_duration", "probability", "predictions"]
        ),
    }
    has_score = F.col("reason").isNull()
    alerted = F.col("predictions").eqNullSafe(1)
    return scored.select(
        "document.*",
        "reason",
        *(
            F.when(has_score, value).alias(name)
            for name, value in prediction_cols.items()
        ),
    ).withColumns({"alerted": alerted, "is_fraud": alerted})


def _to_result_messages(scored: DataFrame) -> DataFrame:
    return to_messages(scored, F.col("result"), "request_id", "received_at")
