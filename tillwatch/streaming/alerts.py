"""Alert consumers that write emails to the outbox and flag stored transactions as fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.payloads import base64_bytes, is_empty, utf8_text
from tillwatch.operators.lookup import Lookup, join_lookups, estimate_row_bytes
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import MESSAGE_SCHEMA, to_ddl
from tillwatch.sinks.messages import EMAIL_SCHEMA, to_emails
from tillwatch.sinks.tables import (
    SEED_BATCH_ID,
    AppendTable,
    UpsertTable,
    append_tables,
)
from tillwatch.sources.messages import decode_push, is_decoded
from tillwatch.sources.tables import (
    Pace,
    create_small_dataframe,
    read_table,
    stream_table,
)
from tillwatch.streaming.batches import await_queries, start_foreach_batch
from tillwatch.streaming.redeliveries import deduplicate_deliveries
from tillwatch.workspace import materialize, resolve_output_folder

NO_DATA = "No data received"

_UPDATE_SCHEMA = {"batch_id": "bigint", "documents": "bigint"}


def alert_mails_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Write one email record per alert message and return the outbox. No email is sent."""
    folder = resolve_output_folder(spark, output_dir)
    await_queries(
        start_mailer(
            stream_table(spark, data_dir, "alert_messages", pace), folder, pace
        )
    )
    return AppendTable(spark, f"{folder}/outbox", to_ddl(EMAIL_SCHEMA)).read()


def start_mailer(alerts: DataFrame, folder: str, pace: Pace = Pace()) -> StreamingQuery:
    """Start a query that appends one email to ``outbox`` per alert message.

    The body is the decoded payload, whether or not it is JSON. An alert that cannot be decoded
    still produces an email, with a null body.
    """
    data = F.col("data")
    body = F.when(is_empty(data), NO_DATA).otherwise(utf8_text(base64_bytes(data)))
    outbox = AppendTable(alerts.sparkSession, f"{folder}/outbox")
    process_batch = deduplicate_deliveries(alerts.sparkSession, outbox.append, folder)
    return start_foreach_batch(to_emails(alerts, body), process_batch, folder, pace)


def flag_stored_fraud_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Flag stored transactions that match an alert as fraud, and return the store.

    Updates ``store``, a copy of the stored transactions. ``changed`` marks the rows this job flagged.
    """
    folder = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "stored_transactions").withColumn(
        "changed", F.lit(False)
    )
    store = UpsertTable(spark, f"{folder}/store", ["doc_id"], search_by="trans_num")
    store.upsert(transactions, SEED_BATCH_ID)
    alerts = stream_table(spark, data_dir, "alert_messages", pace)
    await_queries(start_status_updater(alerts, store, folder, pace))
    return store.read().select(
        "doc_id", "trans_num", "amt", "trans_session", "is_fraud", "changed"
    )


def start_status_updater(
    alerts: DataFrame, store: UpsertTable, folder: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that flags every document in ``store`` whose transaction number matches an alert.

    The store's lookup key must be ``trans_num``. Each batch upserts only the changed documents and
    appends their count to ``updates``. Alerts that cannot be decoded or match no stored document
    are written to ``set_aside``.
    """
    spark = alerts.sparkSession
    reason = (
        F.when(~is_decoded(), F.col("status"))
        .when(F.col("trans_num").isNull(), "no trans_num")
        .otherwise("no such document")
    )

    def process_batch(new_alerts: DataFrame, batch_id: int) -> None:
        matched = materialize(store.find(new_alerts, batch_id))
        trans_nums = matched.select("trans_num")
        is_unflagged = ~F.col("is_fraud")
        size_bytes, update_count = matched.agg(
            F.sum(estimate_row_bytes(trans_nums)), F.count_if(is_unflagged)
        ).first()
        matched_keys = Lookup(trans_nums.distinct(), "trans_num", size=size_bytes or 0)
        unmatched = join_lookups(
            new_alerts, matched_keys, spread_by="message_id", how="left_anti"
        )
        updated = matched.where(is_unflagged).withColumns(
            {"is_fraud": F.lit(True), "changed": F.lit(True)}
        )
        outputs = {
            "set_aside": unmatched.select(*MESSAGE_SCHEMA, reason.alias("reason")),
            "updates": create_small_dataframe(
                spark, [(batch_id, update_count)], _UPDATE_SCHEMA
            ),
        }
        run_concurrently(
            spark,
            lambda: store.upsert(updated, batch_id, update_count),
            lambda: append_tables(folder, batch_id, **outputs),
        )

    decoded = decode_push(alerts, {"trans_num": "string"})
    return start_foreach_batch(
        decoded, deduplicate_deliveries(spark, process_batch, folder), folder, pace
    )
