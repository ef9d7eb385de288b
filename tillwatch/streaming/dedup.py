"""Deduplicate a topic by transaction, removing both redeliveries and repeated transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.schemas import MESSAGE_SCHEMA, to_ddl
from tillwatch.session import session_settings
from tillwatch.sinks.tables import AppendTable, append_tables
from tillwatch.sources.messages import decode_transactions, is_decoded
from tillwatch.sources.tables import Pace, stream_table
from tillwatch.streaming.batches import cached, await_queries, start_foreach_batch
from tillwatch.workspace import resolve_output_folder

_PASSED_SCHEMA = {
    "trans_num": "string",
    "message_id": "bigint",
    "publish_time": "timestamp_ntz",
    "amt": "double",
}

# Duplicates can arrive at any time, so by default keys never expire. RocksDB keeps that state on
# disk, and with changelog checkpointing each batch uploads only its new keys.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def dedup_transactions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    forget_after: str | None = None,
) -> DataFrame:
    """Emit one message per transaction to prevent duplicate scores and alerts."""
    folder = resolve_output_folder(spark, output_dir)
    messages = stream_table(spark, data_dir, "raw_messages", pace)
    await_queries(start_deduplication(messages, folder, pace, forget_after))
    return AppendTable(spark, f"{folder}/passed", to_ddl(_PASSED_SCHEMA)).read()


def start_deduplication(
    messages: DataFrame,
    folder: str,
    pace: Pace = Pace(),
    forget_after: str | None = None,
) -> StreamingQuery:
    """Start a query that writes the first message per transaction number to the ``passed`` topic.

    Messages that cannot be decoded or have no transaction number are written once to ``set_aside``.

    If duplicates only arrive within a known interval, set ``forget_after`` (e.g. '30 days') as a
    state TTL. It runs in processing time from when a key is first seen, so late data is never dropped.
    """
    has_trans_num = F.col("trans_num").isNotNull()
    dedup_key = F.coalesce(
        F.concat(F.lit("t"), "trans_num"),
        F.concat(F.lit("m"), F.col("message_id").cast("string")),
    )
    keyed = decode_transactions(messages, ["trans_num", "amt"]).withColumn(
        "key", dedup_key
    )
    deduplicated = _deduplicate_stream(keyed, "key", forget_after)
    reason = F.when(is_decoded(), "no trans_num").otherwise(F.col("status"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits the state, even if a retry has nothing left to write.
        with cached(batch_df):
            append_tables(
                folder,
                batch_id,
                passed=batch_df.where(has_trans_num).select(*_PASSED_SCHEMA, "data"),
                set_aside=batch_df.where(~has_trans_num).select(
                    *MESSAGE_SCHEMA, reason.alias("reason")
                ),
            )

    with session_settings(messages.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_foreach_batch(deduplicated, process_batch, folder, pace)


def _deduplicate_stream(
    stream: DataFrame, key_col: str, forget_after: str | None
) -> DataFrame:
    locally_deduplicated = _deduplicate_before_shuffle(stream, key_col)
    if forget_after is None:
        return locally_deduplicated.dropDuplicates([key_col])
    watermarked = locally_deduplicated.withColumn(
        "met_at", F.current_timestamp()
    ).withWatermark("met_at", forget_after)
    return watermarked.dropDuplicatesWithinWatermark([key_col])


def _deduplicate_before_shuffle(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch (a few thousand rows) before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all rows of a hot key would go to one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.filter(
                ~batch.column(key_col).to_pandas().duplicated().to_numpy()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)
