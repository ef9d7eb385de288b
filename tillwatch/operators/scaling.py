"""Standardisation and min-max scaling of numeric columns.

MLlib's scalers require vectors without nulls. Here each column is fitted independently on all of
its non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row per column: ``input`` name, ``mean``, sample ``stddev``, ``min`` and ``max``."""
    agg_funcs = {"mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max}
    column_stats = [
        F.struct(
            F.lit(name).alias("input"),
            *(
                agg_func(F.col(name).cast("double")).alias(stat_name)
                for stat_name, agg_func in agg_funcs.items()
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("fitted")).select(F.inline("fitted"))


def with_scaled_features(df: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Add ``<input>_standard`` and ``<input>_minmax``; both are null for zero-variance inputs."""
    scaled_cols = {}
    for stats in scaling_stats.where(F.col("input").isin(df.columns)).collect():
        value = F.col(stats.input)
        mean, stddev, min_value, max_value = (
            F.lit(stats[stat_name]).cast("double")
            for stat_name in ("mean", "stddev", "min", "max")
        )
        scaled_cols[f"{stats.input}_standard"] = F.try_divide(value - mean, stddev)
        scaled_cols[f"{stats.input}_minmax"] = F.try_divide(
            value - min_value, max_value - min_value
        )
    return df.withColumns(scaled_cols)
