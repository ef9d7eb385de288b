"""Row-level features derived from a single payment.

The batch trainer and the served tree model use slightly different weekday and gender encodings.
A saved model only works with the encoding it was trained on, so both are defined here.
Features that require fitted statistics are in ``operators.statistics``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag
from tillwatch.functions.times import utc_now
from tillwatch.schemas import TIME

# Compute age as of a fixed year rather than today so that features are reproducible across runs.
DEFAULT_AS_OF_YEAR = 2025

# Sentinel for ``as_of_year``: use the year in which the query or micro-batch runs.
CURRENT_YEAR = 0

# Constant placeholder: the saved models expect this feature, but no source provides it.
TIME_DURATION = 5


def is_labelled() -> Column:
    """Return whether a transaction is labelled as either fraudulent or legitimate."""
    return F.coalesce(F.col("is_fraud").isin(0, 1), F.lit(False))


def is_usable() -> Column:
    """Return whether a transaction has the amount and label required for training."""
    return F.col("amt").isNotNull() & F.col("is_fraud").isin(0, 1)


def age(as_of_year: int) -> Column:
    """Return the cardholder's age at the end of ``as_of_year`` (negative if born after it)."""
    year = F.year(utc_now()) if as_of_year == CURRENT_YEAR else F.lit(as_of_year)
    return year - F.year("dob")


def late_night() -> Column:
    """Return 1 for a payment made between 21:00 and 05:59, otherwise 0."""
    return flag(~F.hour(TIME).between(6, 20))


def batch_features(as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict[str, Column]:
    """Return batch training features: weekdays start at Sunday = 1; only 'M' is encoded as 1."""
    return {
        **_shared_features(as_of_year),
        "trans_day_of_week": F.dayofweek(TIME),
        "gender_encoded": flag(F.col("gender") == "M"),
    }


def online_features(as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict[str, Column]:
    """Return online serving features: weekdays start at Monday = 0; only 'F' is encoded as 0."""
    return {
        **_shared_features(as_of_year),
        "transaction_month": F.month(TIME),
        "transaction_day": F.dayofmonth(TIME),
        "transaction_day_of_week": F.weekday(TIME),
        "gender_encoded": 1 - flag(F.col("gender") == "F"),
    }


def _shared_features(as_of_year: int) -> dict[str, Column]:
    return {
        "trans_year": F.year(TIME),
        "trans_month": F.month(TIME),
        "trans_day": F.dayofmonth(TIME),
        "trans_hour": F.hour(TIME),
        "dob_year": F.year("dob"),
        "dob_month": F.month("dob"),
        "dob_day": F.dayofmonth("dob"),
        "age": age(as_of_year),
        "time_duration": F.lit(TIME_DURATION),
    }
