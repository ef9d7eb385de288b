"""The online pipeline, run as five independent services connected only by file-based topics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR
from tillwatch.models.trees import TreeModel
from tillwatch.schemas import (
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
    Fields,
    to_ddl,
)
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.messages import EMAIL_SCHEMA
from tillwatch.sinks.tables import AppendTable
from tillwatch.sources.messages import decode_push
from tillwatch.sources.tables import Pace, stream_folder, stream_table
from tillwatch.streaming.alerts import start_mailer
from tillwatch.streaming.batches import await_queries, start_foreach_batch
from tillwatch.streaming.features import load_serving_artifacts, start_feature_job
from tillwatch.streaming.inlet import start_request_ingestion
from tillwatch.streaming.scoring import start_predictor
from tillwatch.streaming.stores import FlaggedHistoryStore, LatestDocumentStore
from tillwatch.workspace import resolve_output_folder


def detect_fraud_through_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    release_dir: str | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Chain the ingestion job, feature job, predictor, mailer and status updater via their topics.

    Each service has its own subfolder and checkpoint, so a slow service never blocks upstream ones
    and other consumers can subscribe to any topic. The status updater maintains the flagged
    ``history`` and ``latest`` tables under ``status``. Returns that history, with a ``mailed``
    flag for each request.
    """
    model = TreeModel.stored(spark, release_dir or data_dir)
    folder = resolve_output_folder(spark, output_dir)
    statistics, encoders = load_serving_artifacts(
        spark, data_dir, f"{folder}/features", release_dir
    )

    def subscribe(table_name: str, schema: Fields = MESSAGE_SCHEMA) -> DataFrame:
        Folder(spark, f"{folder}/{table_name}").create()
        return stream_folder(spark, f"{folder}/{table_name}", schema, pace)

    def start_stages() -> Iterator[list[StreamingQuery]]:
        requests = stream_table(spark, data_dir, "inlet_requests", pace)
        yield [start_request_ingestion(requests, f"{folder}/inlet", pace)]
        raw_messages = subscribe("inlet/raw_messages")
        yield [
            start_feature_job(
                raw_messages,
                statistics,
                encoders,
                f"{folder}/features",
                pace,
                as_of_year,
            )
        ]
        feature_messages = subscribe(
            "features/feature_messages", TABLE_SCHEMAS["feature_messages"]
        )
        yield [start_predictor(feature_messages, model, f"{folder}/predictor", pace)]
        documents = subscribe("inlet/history", DOCUMENT_SCHEMA)
        alerts = subscribe("predictor/alert_messages")
        yield [
            start_mailer(alerts, f"{folder}/mailer", pace),
            start_flagger(documents, alerts, f"{folder}/status", pace),
        ]

    if pace.interval:
        await_queries(*(query for stage in start_stages() for query in stage))
    else:
        for stage in start_stages():
            await_queries(*stage)

    outbox = AppendTable(spark, f"{folder}/mailer/outbox", to_ddl(EMAIL_SCHEMA)).read()
    history = FlaggedHistoryStore(spark, f"{folder}/status").read()
    return history.join(
        outbox, F.col("request_id") == F.col("message_id"), "left"
    ).selectExpr(
        "request_id",
        "trans_num",
        "trans_session",
        "message_id IS NOT NULL AS mailed",
        "is_fraud",
    )


def start_flagger(
    documents: DataFrame, alerts: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that maintains ``history`` and ``latest``, setting fraud flags from alerts.

    An alert may arrive before or after its document.
    """
    history_store = FlaggedHistoryStore(documents.sparkSession, folder)
    latest_store = LatestDocumentStore(documents.sparkSession, f"{folder}/latest")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_document = F.col("request_id").isNotNull()
        fraud_alerts = decode_push(
            events.where(~is_document).select("data"), {"trans_num": "string"}
        )
        latest_store.offer(
            history_store.update(events.where(is_document), fraud_alerts, batch_id),
            batch_id,
        )

    events = documents.unionByName(alerts, allowMissingColumns=True)
    return start_foreach_batch(events, process_batch, folder, pace)
