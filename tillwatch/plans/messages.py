"""Batch jobs for archived requests and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR
from tillwatch.functions.payloads import base64_text
from tillwatch.functions.times import from_epoch_millis, utc_now
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.plans.features import load_history_with_serving_features
from tillwatch.schemas import (
    FLAGS,
    LABEL_COLUMNS,
    MESSAGE_SCHEMA,
    PAYMENT_SCHEMA,
    REQUEST_SCHEMA,
    TIME,
)
from tillwatch.sinks.messages import (
    feature_payload,
    feature_record,
    transaction_payload,
)
from tillwatch.sinks.tables import AppendTable, save_table
from tillwatch.sources.messages import (
    decode_feature_messages,
    decode_push,
    decode_transactions,
    is_decoded,
    drop_redeliveries,
)
from tillwatch.sources.requests import is_accepted, parse_requests
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize, resolve_output_folder

_AUDITED_FIELDS = {
    "trans_num": "string",
    TIME: "bigint",
    "dob": "bigint",
    "cc_num": "bigint",
    "merchant": "int",
    "amt": "double",
    "amt_zscore": "double",
    **dict.fromkeys(FLAGS, "int"),
}


def decode_push_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode archived transaction messages into a typed table, with a status explaining failures.

    Returns one row per message, with its ``deliveries`` count. The output table
    ``decoded_messages`` also keeps the raw ``payload`` of every message whose status is not 'ok'.
    """
    deliveries = read_table(spark, data_dir, "raw_messages")
    messages = deliveries.groupBy(*MESSAGE_SCHEMA).agg(F.count("*").alias("deliveries"))
    decoded = decode_transactions(messages, PAYMENT_SCHEMA)
    output = decoded.withColumn("payload", F.when(~is_decoded(), F.col("data"))).drop(
        "data"
    )
    saved = save_table(
        output, f"{resolve_output_folder(spark, output_dir)}/decoded_messages"
    )
    return saved.drop("payload")


def unpack_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode archived feature messages into one row per record, for auditing model inputs.

    A message with no records still produces a row, with ``record_no`` -1. Its ``records`` count is
    0 for an empty array and null if the payload could not be decoded.
    """
    messages = drop_redeliveries(read_table(spark, data_dir, "feature_messages"))
    exploded = decode_feature_messages(messages, _AUDITED_FIELDS).select(
        "message_id",
        F.array_size("records").alias("length"),
        F.posexplode_outer("records").alias("position", "record"),
    )
    return exploded.select(
        "message_id",
        F.coalesce("position", F.lit(-1)).alias("record_no"),
        F.col("length").alias("records"),
        "record.*",
    ).withColumns(
        {
            TIME: from_epoch_millis(F.col(TIME)),
            "dob": from_epoch_millis(F.col("dob")).cast("date"),
        }
    )


def publish_transaction_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the history as push messages for replay through the online pipeline.

    Appends unpublished transactions to the ``raw_messages`` topic folder. Each message uses the
    row ID as its message ID and the transaction number as its key.
    """
    messages = read_table(spark, data_dir, "card_transactions", spread=True).select(
        F.col("id").alias("message_id"),
        utc_now().alias("publish_time"),
        F.col("trans_num").alias("message_key"),
        base64_text(transaction_payload()).alias("data"),
    )
    topic = AppendTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/raw_messages",
        messages.schema,
    )
    if topic.batches():
        published_ids = Lookup(topic.read().select("message_id"), "message_id")
        messages = join_lookups(
            messages, published_ids, spread_by=None, how="left_anti"
        )
    topic.append(messages)
    return topic.read().select(F.col("message_id").alias("id"), "message_key", "data")


def publish_feature_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    records_per_message: int = 100,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Batch the history into feature messages for bulk replay by a predictor.

    Each message holds the sorted records from a range of ``records_per_message`` consecutive IDs,
    and uses the start of the range as its message ID. Overwrites the ``feature_messages`` table.
    """
    records = load_history_with_serving_features(
        spark, data_dir, as_of_year
    ).withColumnRenamed("id", "Id")
    range_start = F.col("Id") - F.pmod("Id", F.lit(records_per_message))
    sorted_records = F.sort_array(F.collect_list(F.struct(*feature_record())))
    messages = records.groupBy(range_start.alias("message_id")).agg(
        utc_now().alias("publish_time"),
        F.count("*").alias("records"),
        feature_payload(sorted_records).alias("data"),
    )
    saved = save_table(
        messages, f"{resolve_output_folder(spark, output_dir)}/feature_messages"
    )
    return saved.selectExpr("message_id", "records", "CAST(data AS STRING) AS data")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests rejected at ingestion, and whether each transaction was recovered.

    ``recovered`` is true if any earlier or later accepted request has the same transaction number.
    """
    requests = read_table(spark, data_dir, "inlet_requests", spread=True)
    parsed = parse_requests(requests, ["trans_num"])
    rejected_body = F.when(~is_accepted(), F.col("body"))
    validated = materialize(parsed.withColumn("body", rejected_body).drop(TIME))
    recovered = (
        validated.groupBy("trans_num")
        .agg((F.bool_or(is_accepted()) & F.bool_or(~is_accepted())).alias("recovered"))
        .where("recovered")
    )
    rejected = join_lookups(
        validated.where(~is_accepted()),
        Lookup(materialize(recovered), "trans_num"),
        spread_by="request_id",
    )
    return rejected.select(*REQUEST_SCHEMA, "reason", "trans_num", "recovered").fillna(
        {"recovered": False}
    )


def readable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alerted transaction, with label codes decoded for fraud analysts.

    The amount and labels come from the transaction's latest alert.
    """
    fields = {
        "trans_num": "string",
        "amt": "double",
        **dict.fromkeys(LABEL_COLUMNS, "int"),
    }
    decoded = decode_push(
        read_table(spark, data_dir, "alert_messages", spread=True), fields
    )
    keyed_alerts = decoded.where(F.col("trans_num").isNotNull()).drop("data", "status")
    latest = latest_per_key(
        drop_redeliveries(keyed_alerts),
        ["trans_num"],
        ["publish_time", "message_id"],
        alerts=F.count("*"),
        first_alert=F.min("publish_time"),
    )
    encoded_alerts = latest.select(
        "trans_num", "alerts", "first_alert", "amt", *LABEL_COLUMNS
    )
    return LabelCodes.stored(spark, data_dir).decode(
        encoded_alerts, LABEL_COLUMNS, spread_by="trans_num"
    )
