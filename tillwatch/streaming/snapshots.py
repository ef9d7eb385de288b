"""Global and per-card snapshots of the latest transaction, with fraud flags set by a separate job.

Each job writes only to its own tables. The ingestion job publishes every document that it writes to
a snapshot. The status updater consumes those updates along with the predictions, and matches them
on transaction number, so a flag is never applied to a newer document that has since replaced the
one that triggered the alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schemas import DOCUMENT_SCHEMA
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import append_tables
from tillwatch.sources.messages import decode_results
from tillwatch.sources.requests import get_accepted_documents, parse_requests
from tillwatch.sources.tables import Pace, stream_folder, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.stores import FlaggedHistoryStore, LatestSnapshotStore
from tillwatch.workspace import resolve_output_folder


def flag_latest_snapshot_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest transaction globally and per card, while a separate query flags fraud.

    Returns the flagged snapshots from the ``status/snapshots`` table.
    """
    folder = resolve_output_folder(spark, output_dir)
    replacements_path = f"{folder}/inlet/replacements"
    Folder(spark, replacements_path).create()
    replacements = stream_folder(spark, replacements_path, DOCUMENT_SCHEMA, pace)
    results = stream_table(spark, data_dir, "result_messages", pace)
    requests = stream_table(spark, data_dir, "inlet_requests", pace)
    ingestion_query = start_snapshot_ingestion(requests, f"{folder}/inlet", pace)
    if not pace.interval:
        await_queries(ingestion_query)
    await_queries(
        ingestion_query,
        start_snapshot_flagger(replacements, results, f"{folder}/status", pace),
    )

    scope = F.when(F.col("card").isNull(), "all").otherwise("card").alias("scope")
    flagged_snapshots = LatestSnapshotStore(spark, f"{folder}/status/snapshots").read()
    return flagged_snapshots.select(
        scope, "cc_num", "request_id", "received_at", "trans_num", "amt", "is_fraud"
    )


def start_snapshot_ingestion(
    requests: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that upserts the latest accepted requests into ``snapshots``.

    Documents that update a snapshot are also appended to ``replacements``.
    """
    snapshot_store = LatestSnapshotStore(requests.sparkSession, f"{folder}/snapshots")

    def process_batch(documents: DataFrame, batch_id: int) -> None:
        with cached(documents):
            append_tables(
                folder, batch_id, replacements=snapshot_store.offer(documents, batch_id)
            )

    return start_foreach_batch(
        get_accepted_documents(parse_requests(requests)), process_batch, folder, pace
    )


def start_snapshot_flagger(
    replacements: DataFrame, results: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that maintains ``snapshots``, setting fraud flags from predictions.

    A prediction may arrive before or after its document.
    """
    history_store = FlaggedHistoryStore(results.sparkSession, folder)
    snapshot_store = LatestSnapshotStore(results.sparkSession, f"{folder}/snapshots")

    def process_batch(events: DataFrame, batch_id: int) -> None:
        is_document = F.col("request_id").isNotNull()
        payloads = events.where(~is_document).select("data")
        fraud_predictions = decode_results(payloads, "trans_num", "predictions").where(
            "predictions = 1"
        )
        snapshot_store.offer(
            history_store.update(
                events.where(is_document), fraud_predictions, batch_id
            ),
            batch_id,
        )

    events = replacements.unionByName(results, allowMissingColumns=True)
    return start_foreach_batch(events, process_batch, folder, pace)
