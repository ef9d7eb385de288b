"""Feature engineering shared by batch jobs and online serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, is_usable, online_features
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.schemas import LABEL_COLUMNS, TIME


def build_training_examples(
    transactions_df: DataFrame,
    statistics: FeatureStatistics | None = None,
    row_id: str = "id",
) -> DataFrame:
    """Filter to transactions with an amount and a label, and add the three flags.

    By default, statistics are fitted on all of ``transactions_df``, including the rows filtered out.
    """
    statistics = statistics or FeatureStatistics.fit(transactions_df)
    return statistics.with_flags(transactions_df.where(is_usable()), row_id)


def with_serving_features(
    payments_df: DataFrame,
    statistics: FeatureStatistics,
    encoders: LabelCodes,
    row_id: str,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Add the online features and label-encode the six categorical columns. No rows are dropped."""
    enriched_df = statistics.with_flags(payments_df, row_id).withColumns(
        online_features(as_of_year)
    )
    return encoders.encode(enriched_df, LABEL_COLUMNS, row_id)


def serving_rejection_reason() -> Column:
    """Return the online rejection reason for a :func:`with_serving_features` row; null if valid."""
    reasons = {
        TIME: "no readable time",
        "dob": "no readable dob",
        "amt": "no numeric amt",
        **{name: f"unknown {name}" for name in LABEL_COLUMNS},
    }
    when_clauses = " ".join(
        f"WHEN `{name}` IS NULL THEN '{reason}'" for name, reason in reasons.items()
    )
    return F.expr(f"CASE {when_clauses} END")
