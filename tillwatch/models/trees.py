"""The serving model: an additive decision tree ensemble, stored as a table with one row per tree.

The trees are compiled to a single SQL expression, so scoring runs as JVM code in the stage that
reads the rows. It needs no shuffle, and only a very large model needs a Python worker.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag, sigmoid
from tillwatch.models.large_trees import margin_and_leaves
from tillwatch.operators.once import with_column_once
from tillwatch.schemas import TABLE_SCHEMAS, TREE_NODE_SCHEMA
from tillwatch.sources.tables import collect_model, create_small_dataframe, read_table

MAX_NODES = 1_000_000

# About 150 trees of depth 6. Beyond that, planning and compiling the expression takes too long.
MAX_COMPILED_NODES = 20_000


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble in which each tree is a list of nodes, root first.

    Leaf nodes set only ``leaf``. A split node routes a row to child ``missing`` if its ``feature``
    is null, to ``below`` if it is less than ``threshold``, and to ``not_below`` otherwise.
    """

    trees: Sequence[Sequence[Row]]

    @classmethod
    def from_table(cls, trees: DataFrame) -> TreeModel:
        (num_nodes,) = trees.agg(F.sum(F.size("nodes"))).first()
        if not num_nodes or num_nodes > MAX_NODES:
            raise ValueError(
                f"A stored model must have 1 to {MAX_NODES} nodes, not {num_nodes or 0}"
            )
        return cls(
            [row.nodes for row in sorted(trees.collect(), key=lambda row: row.tree_id)]
        )

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> TreeModel:
        return cls.from_table(read_table(spark, data_dir, "model_trees"))

    @property
    def features(self) -> list[str]:
        """Sorted names of the features used in at least one split."""
        return sorted(
            {node.feature for tree in self.trees for node in tree if node.leaf is None}
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` (the sum of leaf values), ``probability`` and ``predictions``."""
        if self._is_compiled:
            tree_exprs = [
                _tree_to_sql(tree, [f"{node.leaf!r}D" for node in tree])
                for tree in self.trees
            ]
            leaf_sum = F.expr(_disable_codegen(_build_balanced_sum(tree_exprs)))
        else:
            leaf_sum, _ = margin_and_leaves(df.sparkSession, self.trees, self.features)
        margin = F.col("margin")
        return with_column_once(
            df.withColumn("margin", leaf_sum), "margin", margin
        ).withColumns({"probability": sigmoid(margin), "predictions": flag(margin > 0)})

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``leaves``: the index of the leaf that the record reaches in each tree."""
        if self._is_compiled:
            tree_exprs = [
                _tree_to_sql(tree, [str(i) for i in range(len(tree))])
                for tree in self.trees
            ]
            leaves = F.expr(_disable_codegen(f"array({', '.join(tree_exprs)})"))
        else:
            _, leaves = margin_and_leaves(df.sparkSession, self.trees, self.features)
        return df.withColumn("leaves", leaves)

    @property
    def _is_compiled(self) -> bool:
        return sum(map(len, self.trees)) <= MAX_COMPILED_NODES


def _disable_codegen(expression: str) -> str:
    """Wrap ``expression`` to exclude it from whole-stage code generation.

    Whole-stage codegen puts all trees in one method, too large for the JVM to JIT-compile. A
    projection containing a lambda is split into many short methods and runs about six times as fast.
    """
    return f"IF(exists(array(true), always -> always), {expression}, NULL)"


def _build_balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms pairwise so that the expression stays shallow for any number of trees."""
    half = len(terms) // 2
    return (
        f"({_build_balanced_sum(terms[:half])} + {_build_balanced_sum(terms[half:])})"
        if half
        else terms[0]
    )


def _tree_to_sql(
    nodes: Sequence[Row], leaf_exprs: Sequence[str], node_idx: int = 0
) -> str:
    """Build SQL that traverses a tree and returns the ``leaf_exprs`` entry for the leaf reached."""
    node = nodes[node_idx]
    if node.leaf is not None:
        return leaf_exprs[node_idx]
    feature = f"`{node.feature.replace('`', '``')}`"
    threshold = f"{node.threshold!r}D"
    left_sql = _tree_to_sql(nodes, leaf_exprs, node.below)
    right_sql = _tree_to_sql(nodes, leaf_exprs, node.not_below)
    # A comparison with null is never true, so the child for missing values goes in the else branch.
    if node.missing == node.below:
        return f"IF({feature} >= {threshold}, {right_sql}, {left_sql})"
    split_sql = f"IF({feature} < {threshold}, {left_sql}, {right_sql})"
    if node.missing == node.not_below:
        return split_sql
    return f"IF({feature} IS NULL, {_tree_to_sql(nodes, leaf_exprs, node.missing)}, {split_sql})"


def convert_saved_gbt_model(
    spark: SparkSession,
    path: str,
    fill_values: Mapping[str, float],
    weights: Sequence[float],
) -> DataFrame:
    """Convert a saved MLlib ``GBTClassificationModel`` to the ``model_trees`` serving format.

    ``fill_values`` maps each feature, in training order, to the value used to fill its nulls.
    Missing values follow the same branch as that value. ``weights`` are the model's tree weights.
    """
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    feature_cols = list(fill_values)
    trees: list[list[dict]] = [[] for _ in weights]
    for node in sorted(
        collect_model(nodes_df, "nodes", MAX_NODES), key=lambda node: node.id
    ):
        serving_node = dict.fromkeys(TREE_NODE_SCHEMA)
        if node.leftChild < 0:
            # MLlib's margin is half the log-odds.
            serving_node["leaf"] = 2 * weights[node.treeID] * node.prediction
        else:
            feature = feature_cols[node.split.featureIndex]
            (inclusive_threshold,) = node.split.leftCategoriesOrThreshold
            serving_node.update(
                feature=feature,
                # MLlib goes left on <= threshold, which is equivalent to < the next larger double.
                threshold=math.nextafter(inclusive_threshold, math.inf),
                below=node.leftChild,
                not_below=node.rightChild,
                missing=(
                    node.leftChild
                    if fill_values[feature] <= inclusive_threshold
                    else node.rightChild
                ),
            )
        trees[node.treeID].append(serving_node)
    return create_small_dataframe(
        spark, list(enumerate(trees)), TABLE_SCHEMAS["model_trees"]
    )
