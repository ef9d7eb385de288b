"""Per-record feature contributions to the serving tree model's margin.

A node's value is the mean leaf value of the records that pass through it. Along a decision path,
each change in node value is attributed to the split feature. A record's contributions therefore
sum to its margin minus the mean margin of all records.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.models.trees import MAX_NODES, TreeModel
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.sources.tables import collect_model, create_small_dataframe


def with_contributions(
    df: DataFrame, population_df: DataFrame, model: TreeModel
) -> DataFrame:
    """Replace ``leaves`` with ``contributions``: (contribution, feature) pairs, sorted descending.

    Both DataFrames come from ``TreeModel.with_leaves``. The rows of ``df`` must be distinct and a
    subset of ``population_df``, which is used to compute the node values.
    """
    contribution_cols = {
        feature: f"_credit_{i}" for i, feature in enumerate(model.features)
    }
    exploded_leaves = F.posexplode("leaves").alias("_tree", "_leaf")
    leaf_counts: dict[int, dict[int, int]] = defaultdict(dict)
    counts_df = population_df.select(exploded_leaves).groupBy("_tree", "_leaf").count()
    for tree, leaf, row_count in collect_model(counts_df, "leaves", MAX_NODES):
        leaf_counts[tree][leaf] = row_count
    contributions_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                tree,
                leaf,
                *(float(contributions[feature]) for feature in contribution_cols),
            )
            for tree in leaf_counts
            for leaf, contributions in _contributions_by_leaf(
                model.trees[tree], leaf_counts[tree]
            )
        ],
        {
            "_tree": "int",
            "_leaf": "int",
            **dict.fromkeys(contribution_cols.values(), "double"),
        },
    )

    group_cols = [name for name in df.columns if name != "leaves"]
    joined_df = join_lookups(
        df.select(*group_cols, exploded_leaves),
        Lookup(contributions_df, "_tree", "_leaf"),
        spread_by=F.struct(*group_cols),
    )
    totals = F.array(
        *(
            F.struct(F.sum(col), F.lit(feature))
            for feature, col in contribution_cols.items()
        )
    )
    named_totals = totals.cast("array<struct<contribution: double, feature: string>>")
    return joined_df.groupBy(*group_cols).agg(
        F.sort_array(named_totals, asc=False).alias("contributions")
    )


def _contributions_by_leaf(
    nodes: Sequence[Row], leaf_counts: Mapping[int, int]
) -> Iterator[tuple[int, Counter]]:
    paths = {
        path[-1]: path for path in _leaf_paths(nodes, [0]) if path[-1] in leaf_counts
    }
    node_counts, node_sums = Counter(), Counter()
    for leaf, path in paths.items():
        for node in path:
            node_counts[node] += leaf_counts[leaf]
            node_sums[node] += leaf_counts[leaf] * nodes[leaf].leaf
    node_means = {node: node_sums[node] / node_counts[node] for node in node_counts}
    for leaf, path in paths.items():
        contributions = Counter()
        for parent, child in pairwise(path):
            contributions[nodes[parent].feature] += (
                node_means[child] - node_means[parent]
            )
        yield leaf, contributions


def _leaf_paths(nodes: Sequence[Row], path: list[int]) -> Iterator[list[int]]:
    node = nodes[path[-1]]
    if node.leaf is not None:
        yield path
        return
    for child in {node.below, node.not_below, node.missing}:
        yield from _leaf_paths(nodes, [*path, child])
