"""Request ingestion: validate, publish and store incoming payment requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.payloads import base64_text
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import DOCUMENT_SCHEMA, REQUEST_SCHEMA, TIME, to_ddl
from tillwatch.sinks.messages import to_messages
from tillwatch.sinks.tables import AppendTable, append_tables
from tillwatch.sources.requests import (
    get_accepted_documents,
    is_accepted,
    parse_requests,
    get_rejected_requests,
)
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.streaming.stores import LatestDocumentStore
from tillwatch.workspace import resolve_output_folder


def ingest_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest the request stream and return the history of accepted requests."""
    folder = resolve_output_folder(spark, output_dir)
    await_queries(
        start_request_ingestion(
            stream_table(spark, data_dir, "inlet_requests", pace), folder, pace
        )
    )
    history = AppendTable(spark, f"{folder}/history", to_ddl(DOCUMENT_SCHEMA)).read()
    return history.select(
        "request_id",
        "received_at",
        TIME,
        "trans_num",
        "cc_num",
        "merchant",
        "amt",
        "trans_session",
        "is_fraud",
    )


def start_request_ingestion(
    requests: DataFrame, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that validates and ingests a stream of requests.

    Invalid requests are written to ``rejected`` with a reason. Accepted request bodies are
    published unchanged to the ``raw_messages`` topic. Their documents are appended to ``history``,
    and the most recent document is kept in ``latest``.
    """
    spark = requests.sparkSession
    latest_store = LatestDocumentStore(spark, f"{folder}/latest")

    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            documents = get_accepted_documents(parsed)
            payload = base64_text(F.col("body"))
            outputs = {
                "rejected": get_rejected_requests(parsed),
                "raw_messages": to_messages(
                    documents, payload, "request_id", "received_at"
                ),
                "history": documents,
            }
            run_concurrently(
                spark,
                lambda: append_tables(folder, batch_id, **outputs),
                lambda: latest_store.offer(documents, batch_id),
            )

    return start_foreach_batch(parse_requests(requests), process_batch, folder, pace)


def latest_transaction_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the single-document ``latest`` snapshot from the request stream and return it."""
    folder = resolve_output_folder(spark, output_dir)
    latest_store = LatestDocumentStore(spark, f"{folder}/latest")

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        # Validation only needs the timestamp, so fully parse just the latest accepted request.
        accepted = (
            parse_requests(requests, names=[])
            .where(is_accepted())
            .select(*REQUEST_SCHEMA)
        )
        latest_request = accepted.orderBy(
            F.desc("received_at"), F.desc("request_id")
        ).limit(1)
        with cached(get_accepted_documents(parse_requests(latest_request))) as document:
            latest_store.offer(document, batch_id)

    requests = stream_table(spark, data_dir, "inlet_requests", pace)
    await_queries(start_foreach_batch(requests, process_batch, folder, pace))
    return latest_store.read().select(
        "request_id",
        "received_at",
        TIME,
        "trans_num",
        "merchant",
        "amt",
        "trans_session",
        "is_fraud",
    )
