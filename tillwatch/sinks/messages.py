"""Serialize message payloads in the format that each downstream job's decoder expects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import to_epoch_millis
from tillwatch.schemas import ONLINE_FEATURES, PAYMENT_SCHEMA, TIME

ALERT_SUBJECT = "Fraud Alert"

EMAIL_SCHEMA = {
    "message_id": "bigint",
    "publish_time": "timestamp_ntz",
    "subject": "string",
    "mail_text": "string",
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def to_json_object(columns: Sequence[str | Column]) -> Column:
    """Serialize ``columns`` as a JSON object with one field per column, including nulls."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def transaction_payload() -> Column:
    """Serialize a labelled transaction as a JSON request body, without its label."""
    return to_json_object([F.col("id").alias("Id"), *PAYMENT_SCHEMA])


def feature_record() -> list[Column]:
    """Return an enriched payment's columns, with timestamp and birth date in epoch milliseconds."""
    return [
        (
            to_epoch_millis(F.col(name)).alias(name)
            if name in (TIME, "dob")
            else F.col(name)
        )
        for name in ("Id", *PAYMENT_SCHEMA, *ONLINE_FEATURES)
    ]


def feature_payload(records: Column) -> Column:
    """Serialize an array of :func:`feature_record` structs as UTF-8 JSON."""
    return F.to_json(records, _JSON_OPTIONS).cast("binary")


def to_messages(
    df: DataFrame,
    data: Column,
    id_col: str = "message_id",
    time_col: str = "publish_time",
) -> DataFrame:
    """Convert rows to topic messages with ``data`` as the payload.

    Each message reuses its source row's id and timestamp, so a rerun publishes identical messages.
    """
    return df.select(
        F.col(id_col).alias("message_id"),
        F.col(time_col).alias("publish_time"),
        data.alias("data"),
    )


def to_emails(messages: DataFrame, body: Column) -> DataFrame:
    """Build one outbox row per message, for a mail relay to send."""
    return messages.select(
        "message_id",
        "publish_time",
        F.lit(ALERT_SUBJECT).alias("subject"),
        body.alias("mail_text"),
    )
