"""Decoders for the four topics. They support batch and streaming input and never drop a message."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import TIME_DURATION
from tillwatch.functions.json_fields import json_object, json_objects
from tillwatch.functions.payloads import base64_bytes, is_empty, utf8_text
from tillwatch.functions.times import readable_date, readable_time
from tillwatch.operators.once import with_column_once
from tillwatch.schemas import MESSAGE_SCHEMA, RAW_PAYMENT_SCHEMA, TIME, Fields

# ``Id`` is the sender's own row number.
TRANSACTION_PAYLOAD_SCHEMA = {"Id": "bigint", **RAW_PAYMENT_SCHEMA}

_RESULT_SCHEMA = {
    "trans_num": "string",
    "amt": "double",
    "probability": "double",
    "predictions": "double",
}


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Redeliveries are exact duplicates, so no sort is needed."""
    return messages.distinct()


def decode_push(messages: DataFrame, fields: Fields) -> DataFrame:
    """Decode the base64-encoded JSON object in ``data``, adding ``fields`` and ``status``.

    ``status`` identifies the first step that failed: 'empty', 'bad_base64', 'bad_utf8' or 'bad_json'.
    Otherwise it is 'ok'. The fields are null if decoding fails.
    """
    df = with_column_once(messages, "_bytes", base64_bytes(F.col("data")))
    df = with_column_once(df, "_text", utf8_text(F.col("_bytes")))
    df = with_column_once(df, "_object", json_object("_text", fields))
    status = (
        F.when(is_empty(F.col("data")), "empty")
        .when(F.col("_bytes").isNull(), "bad_base64")
        .when(F.col("_text").isNull(), "bad_utf8")
        .when(F.col("_object").isNull(), "bad_json")
        .otherwise("ok")
    )
    return df.select(*messages.columns, status.alias("status"), "_object.*")


def is_decoded() -> Column:
    """Check whether :func:`decode_push` decoded a message successfully."""
    return F.col("status") == "ok"


def decode_transactions(messages: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Add ``status`` and the given payment fields to raw messages, using the history table's types."""
    fields = {name: TRANSACTION_PAYLOAD_SCHEMA[name] for name in field_names}
    return with_parsed_times(decode_push(messages, fields))


def decode_for_flags(messages: DataFrame) -> DataFrame:
    """Decode the fields used by the four-input models, adding a ``reason`` to unscorable messages.

    Only unscorable messages retain their payload, which cuts the others' shuffle size to a tenth.
    """
    payments = decode_transactions(messages, [TIME, "trans_num", "merchant", "amt"])
    is_amount_missing = F.col("amt").isNull()
    reason = F.when(~is_decoded(), F.col("status")).when(
        is_amount_missing, "no numeric amt"
    )
    validated = payments.withColumns(
        {"reason": reason, "data": F.when(is_amount_missing, F.col("data"))}
    )
    return validated.drop("status")


def get_quarantined_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages unchanged, with their ``reason``."""
    return validated.where(F.col("reason").isNotNull()).select(
        *MESSAGE_SCHEMA, "reason"
    )


def get_valid_messages(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("data", "reason")


def with_parsed_times(payments: DataFrame) -> DataFrame:
    """Parse the transaction time and birth date strings. Invalid values become null."""
    parsers = {TIME: readable_time, "dob": readable_date}
    return payments.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in parsers.items()
            if name in payments.columns
        }
    )


def decode_feature_messages(messages: DataFrame, fields: Fields) -> DataFrame:
    """Add the payload's ``text``, and its ``records`` as an array of structs with ``fields``.

    ``records`` is null unless the payload is a UTF-8 JSON array of objects or a single object.
    """
    df = with_column_once(messages, "text", utf8_text(F.col("data")))
    return with_column_once(df, "records", json_objects("text", fields))


def decode_model_inputs(messages: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Decode only ``trans_num`` and the model's numeric inputs from each feature record."""
    numeric_fields = {
        name: "double" for name in feature_names if name != "time_duration"
    }
    return decode_feature_messages(messages, {"trans_num": "string", **numeric_fields})


def explode_model_records(messages: DataFrame) -> DataFrame:
    """Explode the records from :func:`decode_model_inputs` into rows with a zero-based ``record_no``."""
    passthrough_cols = [name for name in messages.columns if name != "records"]
    return messages.select(
        *passthrough_cols, F.posexplode("records").alias("record_no", "record")
    ).select(
        *passthrough_cols,
        "record_no",
        "record.*",
        F.lit(TIME_DURATION).alias("time_duration"),
    )


def decode_results(messages: DataFrame, *field_names: str) -> DataFrame:
    """Decode the given fields of result messages and add them as columns.

    ``predictions`` is the predicted label, 0 or 1, or null if the message has no valid prediction.
    """
    fields = {name: _RESULT_SCHEMA[name] for name in field_names}
    df = with_column_once(messages, "_object", json_object("data", fields))
    results = df.select(*messages.columns, "_object.*")
    if "predictions" not in field_names:
        return results
    prediction = F.when(
        F.col("predictions").isin(0, 1), F.col("predictions").try_cast("int")
    )
    return results.withColumn("predictions", prediction)
