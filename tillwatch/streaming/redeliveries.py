"""Exactly-once processing for at-least-once topics, regardless of how late duplicates arrive.

A watermark would drop late messages, while ``dropDuplicates`` without one keeps every ID in
executor state indefinitely and shuffles all duplicates of a message to a single task. Instead,
processed IDs are recorded in a Parquet delivery log. Duplicates share a publish time, so each batch
only reads the log buckets for its own publish dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.lookup import Lookup, estimate_fixed_row_bytes, join_lookups
from tillwatch.parallel import run_concurrently
from tillwatch.sinks.tables import UpsertTable
from tillwatch.sources.messages import drop_redeliveries
from tillwatch.streaming.batches import BatchHandler
from tillwatch.workspace import counted, materialize


def deduplicate_deliveries(
    spark: SparkSession, handler: BatchHandler, folder: str
) -> BatchHandler:
    """Wrap ``handler`` so that its input messages are deduplicated within and across batches.

    Processed message IDs are tracked in the ``deliveries`` table in ``folder``.
    """
    schema = "message_id bigint, publish_day date"
    delivery_log = UpsertTable(
        spark, f"{folder}/deliveries", ["message_id"], schema, "publish_day"
    )

    def drop_processed(
        messages: DataFrame, ids: DataFrame, row_count: int, batch_id: int
    ) -> DataFrame:
        def build_id_lookup(df: DataFrame) -> Lookup:
            # The batch's row count is an upper bound for both its IDs and their matches in the log.
            return Lookup(
                df.select("message_id"),
                "message_id",
                size=row_count * estimate_fixed_row_bytes(1),
            )

        def filter_to_batch(stored: DataFrame) -> DataFrame:
            return join_lookups(
                stored, build_id_lookup(ids), spread_by=None, how="left_semi"
            )

        processed_ids = build_id_lookup(
            delivery_log.find(ids, batch_id, only=filter_to_batch)
        )
        # Materialize to avoid replanning the delivery log lookup for every action in the handler.
        return materialize(
            join_lookups(messages, processed_ids, spread_by=None, how="left_anti")
        )

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        messages = drop_redeliveries(deliveries)
        with counted(messages) as row_count:
            if not row_count:
                return
            ids = messages.selectExpr("message_id", "date(publish_time) AS publish_day")
            new_messages = (
                messages
                if delivery_log.is_unwritten(batch_id)
                else drop_processed(messages, ids, row_count, batch_id)
            )
            run_concurrently(
                spark,
                lambda: delivery_log.upsert(ids, batch_id, row_count),
                lambda: handler(new_messages, batch_id),
            )

    return process_batch
