"""Score with a fitted random forest truncated to a lower depth.

A forest is trained level by level on fixed bootstrap samples, so truncating it is equivalent to
training with the same seed and a lower max depth. One fit can be reused for any depth up to its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row

from tillwatch.models.trees import TreeModel
from tillwatch.schemas import MODEL_INPUTS, TREE_NODE_SCHEMA
from tillwatch.sources.tables import collect_model
from tillwatch.workspace import resolve_output_folder


def predict_to_depth(
    forest: RandomForestClassificationModel, df: DataFrame, depth: int
) -> DataFrame:
    """Add the fraud ``probability`` predicted by ``forest`` truncated to ``depth``."""
    spark = df.sparkSession
    # MLlib only exposes the class counts of internal nodes in a saved model.
    path = resolve_output_folder(spark, None)
    forest.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    trees: list[dict[int, Row]] = [{} for _ in forest.treeWeights]
    for node in collect_model(nodes_df, "nodes", forest.totalNumNodes):
        trees[node.treeID][node.id] = node
    scored_df = TreeModel([_truncate_tree(tree, depth) for tree in trees]).score(df)
    # Exclude trees with an empty bootstrap sample from the average.
    num_voting_trees = max(1, sum(any(tree[0].impurityStats) for tree in trees))
    return scored_df.select(
        *df.columns, (scored_df["margin"] / num_voting_trees).alias("probability")
    )


def _truncate_tree(
    tree: Mapping[int, Row], depth: int, root: int = 0, offset: int = 0
) -> list[Row]:
    """Truncate the subtree at ``root`` to ``depth``, as serving nodes indexed from ``offset``."""
    node = tree[root]
    empty_node = dict.fromkeys(TREE_NODE_SCHEMA)
    # MLlib prunes a subtree to a single leaf when all its leaves predict the same label.
    if len(_leaf_predictions(tree, depth, root)) == 1:
        legit_count, fraud_count = node.impurityStats
        return [
            Row(
                **{
                    **empty_node,
                    "leaf": fraud_count / max(legit_count + fraud_count, 1),
                }
            )
        ]
    left_nodes = _truncate_tree(tree, depth - 1, node.leftChild, offset + 1)
    right_offset = offset + 1 + len(left_nodes)
    (inclusive_threshold,) = node.split.leftCategoriesOrThreshold
    split = {
        "feature": MODEL_INPUTS[node.split.featureIndex],
        "threshold": math.nextafter(inclusive_threshold, math.inf),
        "below": offset + 1,
        "not_below": right_offset,
        "missing": offset + 1,
    }
    right_nodes = _truncate_tree(tree, depth - 1, node.rightChild, right_offset)
    return [Row(**{**empty_node, **split}), *left_nodes, *right_nodes]


def _leaf_predictions(tree: Mapping[int, Row], depth: int, root: int) -> set[float]:
    node = tree[root]
    if depth == 0 or node.leftChild < 0:
        return {node.prediction}
    return _leaf_predictions(tree, depth - 1, node.leftChild) | _leaf_predictions(
        tree, depth - 1, node.rightChild
    )
