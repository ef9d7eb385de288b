"""Kafka source and sink, as an alternative to file-based topics.

Requires Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.times import from_epoch_millis
from tillwatch.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tillwatch.sources.tables import Pace

_OFFSET_BITS = 48


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    table_name: str,
    max_messages: int = 10_000_000,
) -> DataFrame:
    """Stream a Kafka topic using the schema of the request or topic table ``table_name``."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": max_messages,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load(), table_name
    )


def from_kafka_records(records: DataFrame, table_name: str) -> DataFrame:
    """Convert Kafka records to rows with the schema of ``table_name``.

    Relayed messages keep their original ID and publish time, so redeliveries are exact duplicates.
    Other records get an ID derived from their partition and offset.
    """
    id_column, time_column, payload_column = TABLE_SCHEMAS[table_name]
    fallback_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    kafka_timestamp = from_epoch_millis(F.unix_millis("timestamp"))
    return records.select(
        F.coalesce(_get_header("message_id"), fallback_id).alias(id_column),
        F.coalesce(_get_header("publish_time"), kafka_timestamp).alias(time_column),
        F.col("value")
        .cast(TABLE_SCHEMAS[table_name][payload_column])
        .alias(payload_column),
    )


def start_kafka_relay(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    folder: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start an at-least-once relay from a message stream, such as a file-based topic, to Kafka."""
    return (
        to_kafka_records(messages)
        .writeStream.format("kafka")
        .options(**{"kafka.bootstrap.servers": bootstrap_servers, "topic": topic})
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**pace.trigger())
        .start()
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with the message ID and publish time as headers."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("message_id", "publish_time")
    )
    value = F.col("data").cast("binary").alias("value")
    return messages.select(value, F.array(*headers).alias("headers"))


def _get_header(name: str) -> Column:
    header = F.get(F.filter("headers", lambda header: header.key == name), 0)
    return header.value.cast("string").try_cast(MESSAGE_SCHEMA[name])
