"""Timestamp parsing and bucketing.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC. They are never cast to a time-zone-aware type,
so the session time zone and its daylight-saving gaps cannot shift a payment's timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def readable_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``; null if invalid. Allows a ``T`` separator and ``Z`` suffix."""
    well_formed = text.rlike(rf"\A{DATE_PATTERN}[ T]{CLOCK_PATTERN}Z?\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def readable_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    ts = F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH))
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), ts)


def millis_between(start: Column, end: Column) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.001' SECOND"))


def to_epoch_millis(ts: Column) -> Column:
    """Convert a timestamp or date to epoch milliseconds. Dates are taken at the start of day."""
    return millis_between(F.expr(_EPOCH), ts.cast("timestamp_ntz"))


def to_epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to epoch microseconds, preserving its full precision."""
    return F.call_function(
        "div", ts - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_second(ts: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    return days * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return from_epoch_millis(F.unix_millis(F.current_timestamp()))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(ts.cast("date"), "month")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def session_of_day(ts: Column) -> Column:
    """Bucket a timestamp into a six-hour period of the day. Null maps to 'evening'."""
    hour = F.hour(ts)
    return (
        F.when(hour < 6, "late_night")
        .when(hour < 12, "morning")
        .when(hour < 18, "afternoon")
        .otherwise("evening")
    )
