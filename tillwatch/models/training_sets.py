"""MLlib training sets, prepared once and reused across hyperparameter settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tillwatch.models.cells import merge_weighted_examples
from tillwatch.schemas import MODEL_INPUTS
from tillwatch.workspace import materialize

# MLlib trees don't accept nulls, so they are filled with a sentinel below any real feature value.
MISSING_VALUE_SENTINEL = -1e15

# Declaring the classes saves MLlib a pass over the data, and keeps both even if only one occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Training can make hundreds of passes over the data, each with its own task launch overhead.
_MIN_EXAMPLES_PER_TASK = 25_000
_MAX_EXAMPLES_PER_TASK = 2_000_000
_MAX_SMALL_TASKS = 64


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature ``vectors`` and the ``assembler`` that builds them from feature columns."""

    assembler: VectorAssembler
    vectors: DataFrame
    size: int

    def fit(self, classifier: Estimator) -> PipelineModel:
        if not self.size:
            raise ValueError("There are no labelled rows to learn from")
        return PipelineModel([self.assembler, classifier.fit(self.vectors)])


def build_linear_training_set(weighted_df: DataFrame) -> TrainingSet:
    merged_df = materialize(merge_weighted_examples(weighted_df))
    num_rows = merged_df.count()
    if _get_num_partitions(num_rows) > merged_df.rdd.getNumPartitions():
        merged_df = materialize(merged_df.repartition(_get_num_partitions(num_rows)))
    return _assemble_training_set(
        merged_df.coalesce(_get_num_partitions(num_rows)), MODEL_INPUTS, num_rows
    )


def build_tree_training_set(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS, row_id: str = "id"
) -> TrainingSet:
    """Build an unaggregated training set, filling null features with ``MISSING_VALUE_SENTINEL``.

    MLlib samples rows by position. Rows are therefore partitioned and sorted by ``row_id`` only, so
    training is reproducible regardless of file layout and cluster size.
    """
    feature_exprs = (
        f"coalesce(double(`{name}`), {MISSING_VALUE_SENTINEL}D) AS `{name}`"
        for name in feature_cols
    )
    examples_df = df.selectExpr(f"`{row_id}` AS _row", *feature_exprs, "is_fraud")
    num_rows = examples_df.count()
    partitioned_df = examples_df.repartition(
        _get_num_partitions(num_rows), "_row"
    ).sortWithinPartitions("_row")
    return _assemble_training_set(
        materialize(partitioned_df.drop("_row")), feature_cols, num_rows
    )


def build_weighted_training_set(
    df: DataFrame, feature_cols: Sequence[str]
) -> TrainingSet:
    """Build a weighted training set, partitioned and sorted by value for a fixed summation order."""
    num_rows = df.count()
    partitioned_df = df.repartition(
        _get_num_partitions(num_rows), *feature_cols
    ).sortWithinPartitions(*df.columns)
    return _assemble_training_set(materialize(partitioned_df), feature_cols, num_rows)


def _get_num_partitions(num_rows: int) -> int:
    preferred_partitions = min(num_rows / _MIN_EXAMPLES_PER_TASK, _MAX_SMALL_TASKS)
    return math.ceil(max(1, preferred_partitions, num_rows / _MAX_EXAMPLES_PER_TASK))


def _assemble_training_set(
    df: DataFrame, feature_cols: Sequence[str], num_rows: int
) -> TrainingSet:
    """Assemble feature vectors.

    MLlib reads its input multiple times, so ``df`` should be materialized with no shuffle after it.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    vectors_df = assembler.transform(df).withMetadata(
        "is_fraud", _BINARY_LABEL_METADATA
    )
    return TrainingSet(assembler, vectors_df, num_rows)
