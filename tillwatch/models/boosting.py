"""Gradient-boosted trees trained on pre-aggregated data to avoid a full scan per iteration.

MLlib chooses its candidate split thresholds once, then scans all rows for each level of each tree.
Rows with the same label and feature bins have the same residual in every iteration, so they can be
aggregated into one weighted example. The model matches one trained on the raw rows, up to rounding.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.cells import aggregate_examples
from tillwatch.models.training_sets import TrainingSet, build_weighted_training_set
from tillwatch.parallel import parallel_map
from tillwatch.sources.tables import create_small_dataframe

_MAX_TREE_DEPTH = 30
_RANKS_PER_BIN = 4


def fit_boosted(train_set: TrainingSet, booster: GBTClassifier) -> PipelineModel:
    """Fit the same model as ``train_set.fit(booster)`` without a full scan per boosting iteration.

    This only helps with a few features. With dozens, almost no two rows share all their bins.
    """
    # These settings sample or count individual rows, which weighted examples cannot reproduce.
    if (
        booster.getSubsamplingRate() < 1
        or booster.getMinInstancesPerNode() > 1
        or train_set.size < 2
    ):
        return train_set.fit(booster)
    spark = train_set.vectors.sparkSession
    feature_cols = train_set.assembler.getInputCols()
    candidates = parallel_map(
        spark,
        lambda feature: _candidate_thresholds(train_set.vectors, feature, booster),
        feature_cols,
    )
    thresholds = dict(zip(feature_cols, candidates))
    binned = train_set.vectors.withColumns(
        {
            feature: _bin_representative(feature, thresholds[feature])
            for feature in feature_cols
        }
    )
    aggregated = aggregate_examples(binned, inputs=feature_cols)
    weighted_set = build_weighted_training_set(
        aggregated.unionByName(_threshold_marker_rows(spark, thresholds)), feature_cols
    )
    min_weight_fraction = max(
        booster.getMinWeightFractionPerNode(), 0.5 / train_set.size
    )
    param_map = {
        booster.weightCol: "weight",
        # Use enough bins that MLlib neither samples the examples nor merges any of their values.
        booster.maxBins: max(
            2 * booster.getMaxBins(), math.isqrt(weighted_set.size) + 1
        ),
        # Prevent leaves that contain only zero-weight marker rows.
        booster.minWeightFractionPerNode: min_weight_fraction,
    }
    return weighted_set.fit(booster.copy(param_map))


def _candidate_thresholds(
    df: DataFrame, feature: str, booster: GBTClassifier
) -> list[float]:
    """Return the split thresholds ``booster`` would consider for ``feature``, in ascending order.

    A regression tree with the same seed and bin count gets the same candidates, and must use all of
    them to fit the feature's own rank. Adding a hash breaks ties between values of the same rank.
    """
    values = df.select(F.col(feature).alias("value"))
    max_bins = booster.getMaxBins()
    discretizer = QuantileDiscretizer(
        numBuckets=_RANKS_PER_BIN * max_bins, inputCol="value", outputCol="rank"
    )
    ranked = discretizer.fit(values).transform(values)
    labelled = ranked.withColumn("label", F.col("rank") + F.hash("value") / 2**32)
    vectors = VectorAssembler(inputCols=["value"], outputCol="features").transform(
        labelled
    )
    tree = DecisionTreeRegressor(
        maxDepth=_MAX_TREE_DEPTH, maxBins=max_bins, seed=booster.getSeed()
    )
    return sorted(
        map(float, re.findall(r"<= (\S+)\)", tree.fit(vectors).toDebugString))
    )


def _bin_representative(feature: str, thresholds: Sequence[float]) -> Column:
    """Map ``feature`` to just below its bin's upper threshold, or just above the last threshold."""
    bin_cases = (
        F.when(F.col(feature) <= t, math.nextafter(t, -math.inf)) for t in thresholds
    )
    return F.coalesce(*bin_cases, F.lit(_values_just_above(thresholds)[-1]))


def _threshold_marker_rows(
    spark: SparkSession, thresholds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build zero-weight marker rows just above each threshold.

    MLlib splits midway between adjacent values, so the markers preserve the original thresholds.
    """
    columns = [_values_just_above(values) for values in thresholds.values()]
    rows = [
        (*(column[n % len(column)] for column in columns), 0, 0)
        for n in range(max(map(len, columns)))
    ]
    fields = {
        **dict.fromkeys(thresholds, "double"),
        "is_fraud": "int",
        "weight": "bigint",
    }
    return create_small_dataframe(spark, rows, fields)


def _values_just_above(thresholds: Sequence[float]) -> list[float]:
    return [math.nextafter(t, math.inf) for t in thresholds] or [0.0]
