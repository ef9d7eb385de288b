"""Batch maintenance of the history store: backfills, upserts and the per-card snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import readable_time
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import RAW_PAYMENT_SCHEMA, TIME, to_ddl
from tillwatch.sinks.tables import SEED_BATCH_ID, AppendTable, UpsertTable, save_table
from tillwatch.sources.requests import get_accepted_documents, parse_requests
from tillwatch.sources.tables import read_table
from tillwatch.workspace import resolve_output_folder

# One document version. source_id is the doc_id for origin 'stored', or request_id for 'request'.
_VERSION_SCHEMA = {
    "origin": "string",
    "source_id": "bigint",
    "stored_at": "timestamp_ntz",
    **RAW_PAYMENT_SCHEMA,
    "trans_session": "string",
    "is_fraud": "boolean",
    "body": "string",
}


def append_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a backlog of accepted requests to the history, partitioned by transaction date.

    The ``history`` table is seeded with the stored documents. Requests already in the table are
    skipped, so the job is idempotent and can be rerun on the same or an extended backlog.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/history"
    history = AppendTable(
        spark, path, to_ddl({**_VERSION_SCHEMA, "trans_date": "date"})
    )
    backlog = _requests_to_versions(_read_new_requests(spark, data_dir, history))
    run_concurrently(
        spark,
        lambda: history.append(
            _rebalance_by_date(_read_stored_versions(spark, data_dir)),
            SEED_BATCH_ID,
            ["trans_date"],
        ),
        lambda: history.append(
            _rebalance_by_date(backlog), partition_by=["trans_date"]
        ),
    )
    return history.read().select(
        "origin",
        "source_id",
        "stored_at",
        "trans_date",
        "trans_num",
        "amt",
        "trans_session",
        "is_fraud",
    )


def upsert_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted requests into the store, keeping one document per transaction number.

    Keeps the latest version and flags it as fraud if any version was flagged. New requests are
    appended to the ``applied_requests`` write-ahead log before being merged into ``store``, so a
    rerun resumes an interrupted merge without double-counting.
    """
    folder = resolve_output_folder(spark, output_dir)
    seed_documents = _deduplicate_versions(
        _with_document_key(_read_stored_versions(spark, data_dir))
    )
    store = UpsertTable(
        spark, f"{folder}/store", ["document_key"], seed_documents.schema
    )
    request_log = AppendTable(
        spark, f"{folder}/applied_requests", to_ddl(_VERSION_SCHEMA)
    )
    backlog = _requests_to_versions(_read_new_requests(spark, data_dir, request_log))
    run_concurrently(
        spark,
        lambda: store.upsert(seed_documents, SEED_BATCH_ID),
        lambda: request_log.append(backlog),
    )

    for batch_id in request_log.batches():
        if not store.has_batch(batch_id):
            updates = _with_document_key(request_log.read_batch(batch_id))
            existing = store.find(updates, batch_id)
            store.upsert(_deduplicate_versions(existing.unionByName(updates)), batch_id)
    return store.read().select(
        "origin",
        "source_id",
        "trans_num",
        "stored_at",
        "merchant",
        "amt",
        "trans_session",
        "versions",
        "is_fraud",
    )


def latest_transaction_per_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of each card's latest document, document count and fraud flag count.

    Documents are ordered by ``stored_at``, so a late or retried request can count as the latest.
    Writes ``latest_per_card``.
    """
    documents = read_table(spark, data_dir, "stored_transactions").select(
        "cc_num", "doc_id", "stored_at", "trans_num", "merchant", "amt", "is_fraud"
    )
    latest = latest_per_key(
        documents.where(F.col("cc_num").isNotNull()),
        ["cc_num"],
        ["stored_at", "doc_id"],
        documents=F.count("*"),
        flagged=F.count_if("is_fraud"),
    )
    return save_table(
        latest, f"{resolve_output_folder(spark, output_dir)}/latest_per_card"
    )


def _read_stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    extra_columns = {
        "origin": F.lit("stored"),
        "source_id": F.col("doc_id"),
        "body": F.lit(None).cast("string"),
    }
    return (
        read_table(spark, data_dir, "stored_transactions")
        .withColumns(extra_columns)
        .select(*_VERSION_SCHEMA)
    )


def _requests_to_versions(requests: DataFrame) -> DataFrame:
    extra_columns = {
        "origin": F.lit("request"),
        "source_id": F.col("request_id"),
        "stored_at": F.col("received_at"),
    }
    return (
        get_accepted_documents(parse_requests(requests))
        .withColumns(extra_columns)
        .select(*_VERSION_SCHEMA)
    )


def _read_new_requests(
    spark: SparkSession, data_dir: str, table: AppendTable
) -> DataFrame:
    """Return the requests not yet in ``table``, skipping table files that predate the backlog."""
    requests = read_table(spark, data_dir, "inlet_requests", spread=True)
    if not table.batches():
        return requests
    min_received_at = requests.agg(F.min("received_at").cast("string")).collect()[0][0]
    recent = table.read().where(
        (F.col("origin") == "request")
        & (F.col("stored_at") >= F.lit(min_received_at).cast("timestamp_ntz"))
    )
    existing_ids = Lookup(
        recent.select(F.col("source_id").alias("request_id")), "request_id"
    )
    return join_lookups(requests, existing_ids, spread_by=None, how="left_anti")


def _rebalance_by_date(versions: DataFrame) -> DataFrame:
    # Rebalancing writes one file per low-volume date and splits skewed dates across tasks.
    with_date = versions.withColumn(
        "trans_date", readable_time(F.col(TIME)).cast("date")
    )
    return with_date.hint("rebalance", "trans_date")


def _with_document_key(versions: DataFrame) -> DataFrame:
    """Key each version by transaction number, falling back to origin and source ID if it is null."""
    key = F.coalesce(
        F.concat(F.lit("number:"), "trans_num"), F.concat_ws(":", "origin", "source_id")
    )
    return versions.withColumns(
        {"document_key": key, "versions": F.lit(1).cast("bigint")}
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(
        versions.withColumn("is_request", F.col("origin") == "request"),
        ["document_key"],
        ["stored_at", "is_request", "source_id"],
        versions=F.sum("versions"),
        is_fraud=F.bool_or("is_fraud"),
    ).drop("is_request")
