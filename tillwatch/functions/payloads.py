"""Base64 and UTF-8 helpers for push message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_bytes(text: Column) -> Column:
    """Decode standard padded base64, returning null for any other input.

    Spark's decoder tolerates whitespace and missing padding. The length checks reject both.
    """
    padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    length = F.octet_length(text)
    expected_length = F.when(length % 4 == 0, length / 4 * 3 - padding)
    # Wrap the bytes in a single-element array to validate and return them without decoding twice.
    decoded = F.array(F.try_to_binary(text, F.lit("base64")))
    return F.get(
        F.filter(decoded, lambda data: F.octet_length(data) == expected_length), 0
    )


def base64_text(text: Column) -> Column:
    """Encode the UTF-8 bytes of ``text`` as standard padded base64 without line breaks."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def utf8_text(data: Column) -> Column:
    """Decode ``data`` as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(data.cast("string"))


def is_empty(data: Column) -> Column:
    """Check whether a payload is null or zero-length. Whitespace does not count as empty."""
    return F.coalesce(F.octet_length(data), F.lit(0)) == 0
