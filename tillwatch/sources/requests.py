"""Validate payment requests posted to the ingestion endpoint and convert them to documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_fields import json_object
from tillwatch.functions.payloads import is_empty
from tillwatch.functions.times import readable_time, session_of_day
from tillwatch.operators.once import with_column_once
from tillwatch.schemas import RAW_PAYMENT_SCHEMA, TIME
from tillwatch.sources.messages import TRANSACTION_PAYLOAD_SCHEMA

# These match the error responses that clients receive from the ingestion endpoint.
REASON_NOT_AN_OBJECT = "Not a JSON object"
REASON_MISSING_TIME = "No date_time in the body"


def parse_requests(
    requests: DataFrame, names: Iterable[str] = RAW_PAYMENT_SCHEMA
) -> DataFrame:
    """Add the raw timestamp and named fields from the body, and a rejection ``reason``, if any.

    The body only has to be a JSON object whose timestamp is a non-empty string, parseable or not.
    """
    fields = {name: TRANSACTION_PAYLOAD_SCHEMA[name] for name in (TIME, *names)}
    df = with_column_once(requests, "_object", json_object("body", fields))
    reason = F.when(F.col("_object").isNull(), REASON_NOT_AN_OBJECT).when(
        is_empty(F.col("_object")[TIME]), REASON_MISSING_TIME
    )
    return df.select(*requests.columns, "_object.*", reason.alias("reason"))


def is_accepted() -> Column:
    return F.col("reason").isNull()


def get_accepted_documents(parsed: DataFrame) -> DataFrame:
    """Return accepted requests with ``trans_session``, and ``is_fraud`` false regardless of the body.

    The raw body is retained so that fields outside the schema are not lost.
    """
    session = session_of_day(readable_time(F.col(TIME)))
    accepted = parsed.where(is_accepted()).drop("reason")
    return accepted.withColumns({"trans_session": session, "is_fraud": F.lit(False)})


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the rejected requests unchanged, with their ``reason``."""
    return parsed.where(~is_accepted()).select(
        "request_id", "received_at", "body", "reason"
    )
