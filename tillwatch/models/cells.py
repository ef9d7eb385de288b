"""Aggregate duplicate training examples into distinct rows weighted by row count.

The four features are an amount and three flags, so a long history contains many duplicates.
Weighted examples give the same results as raw rows when training a linear model or evaluating any
model. They are never used to train tree models, which resample individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.schemas import MODEL_INPUTS
from tillwatch.workspace import materialize


def aggregate_examples(
    examples_df: DataFrame, *keys: str | Column, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Group by ``keys``, features and label, and materialize with the row count as ``weight``."""
    weighted_df = examples_df.groupBy(*keys, *inputs, "is_fraud").agg(
        F.count("*").alias("weight")
    )
    return materialize(weighted_df)


def merge_weighted_examples(weighted_df: DataFrame) -> DataFrame:
    """Sum the weights by features and label, dropping any additional grouping keys."""
    return weighted_df.groupBy(*MODEL_INPUTS, "is_fraud").agg(
        F.sum("weight").alias("weight")
    )
