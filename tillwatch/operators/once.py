"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` exactly once per row.

    Predicate pushdown inlines a projected expression into the filter, so three predicates on a
    parsed payload would parse it four times. The explode acts as a barrier to that pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(expr)))
