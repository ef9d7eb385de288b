"""Vectorized NumPy tree traversal for models too large to compile to SQL."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F


def margin_and_leaves(
    spark: SparkSession, trees: Sequence[Sequence[Row]], features: Sequence[str]
) -> tuple[Column, Column]:
    """Return columns for each record's margin (sum of leaf values) and array of leaf indices.

    Leaf values are summed pairwise in the same order as in a compiled model, so rounding matches.
    """
    tree_arrays = spark.sparkContext.broadcast(
        [_as_arrays(nodes, features) for nodes in trees]
    )

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def traverse_trees(batch: pd.DataFrame):
        values = batch.to_numpy("float64")
        row_idx = np.arange(len(batch))
        for feature_idx, thresholds, children, leaf_values in tree_arrays.value:
            node_idx = np.zeros(len(batch), "int32")
            while np.isnan(leaf_values[node_idx]).any():
                value = values[row_idx, feature_idx[node_idx]]
                node_idx = children[
                    node_idx,
                    np.where(np.isnan(value), 2, value >= thresholds[node_idx]),
                ]
            yield node_idx, leaf_values[node_idx]

    def sum_pairwise(tree_outputs, count: int):
        half = count // 2
        if not half:
            return next(tree_outputs)[1]
        return sum_pairwise(tree_outputs, half) + sum_pairwise(
            tree_outputs, count - half
        )

    @F.pandas_udf("double")
    def margin_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(sum_pairwise(traverse_trees(batch), len(tree_arrays.value)))

    @F.pandas_udf("array<int>")
    def leaves_udf(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(np.column_stack([leaf_idx for leaf_idx, _ in traverse_trees(batch)]))
        )

    feature_struct = F.struct(
        *(F.col(name).cast("double").alias(name) for name in features)
    )
    return margin_udf(feature_struct), leaves_udf(feature_struct)


def _as_arrays(nodes: Sequence[Row], features: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return feature index, threshold, child and leaf value arrays. Leaves point to themselves."""
    split_mask = [node.leaf is None for node in nodes]
    children = [
        (node.below, node.not_below, node.missing) if split_mask[i] else (i, i, i)
        for i, node in enumerate(nodes)
    ]
    return (
        np.array(
            [
                features.index(n.feature) if is_split else 0
                for n, is_split in zip(nodes, split_mask)
            ]
        ),
        np.array([node.threshold for node in nodes], "float64"),
        np.array(children, "int32"),
        np.array([node.leaf for node in nodes], "float64"),
    )
