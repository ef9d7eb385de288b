"""Deduplicate rows, keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    ``aggregates`` are computed over all rows of a key and replace any column of the same name.
    Unlike a ranking window, this uses partial aggregation before the shuffle, so skewed keys add
    no cost. If ``key_cols`` is empty, the result has at most one row.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_newest")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row, *(expr.alias(name) for name, expr in aggregates.items()))
        .where(F.col("_newest").isNotNull())
        .select(*key_cols, "_newest.*", *aggregates)
    )
