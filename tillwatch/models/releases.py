"""Serving model releases: the trees with their feature statistics and label encoders.

A release is a ``version=N`` folder with ``model_trees.parquet``, ``statistics`` and ``encoders``.
It is published atomically, and the online jobs take its path as ``release_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import classifiers, training_sets
from tillwatch.models.trees import convert_saved_gbt_model
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.features import with_serving_features
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import run_concurrently
from tillwatch.schemas import SCORING_COLUMNS
from tillwatch.sinks.folders import Folder

# Exclude row IDs and card numbers, which the model could memorize, and the constant time_duration.
SERVED_INPUTS = tuple(
    n for n in SCORING_COLUMNS if n not in ("id", "cc_num", "time_duration")
)


def load_release_artifacts(
    spark: SparkSession, release_dir: str
) -> tuple[FeatureStatistics, LabelCodes]:
    statistics = FeatureStatistics.load(spark, f"{release_dir}/statistics")
    return statistics, LabelCodes.load(spark, f"{release_dir}/encoders")


def publish_release(
    releases_folder: Folder,
    trees: Callable[[str], DataFrame],
    statistics: FeatureStatistics,
    encoders: LabelCodes,
) -> str:
    """Publish a release and return its path. ``trees`` is called with the path being written."""

    def write_artifacts(path: str) -> None:
        run_concurrently(
            statistics.rows.sparkSession,
            lambda: trees(path).write.parquet(f"{path}/model_trees.parquet"),
            lambda: statistics.save(f"{path}/statistics"),
            lambda: encoders.save(f"{path}/encoders"),
        )

    return f"{releases_folder.path}/version={releases_folder.publish_version(write_artifacts)}"


def train_and_release(
    releases_folder: Folder,
    train_df: DataFrame,
    statistics: FeatureStatistics,
    encoders: LabelCodes,
    iterations: int,
    max_depth: int,
    as_of_year: int,
) -> str:
    """Train a GBT model on the serving features of ``train_df``, publish it and return the path.

    The native MLlib model is also saved in the release as ``booster``.
    """
    features_df = with_serving_features(
        train_df, statistics, encoders, "id", as_of_year
    )
    estimator = classifiers.boosted_trees(iterations, max_depth)
    booster = (
        training_sets.build_tree_training_set(features_df, SERVED_INPUTS)
        .fit(estimator)
        .stages[-1]
    )

    def export_trees(path: str) -> DataFrame:
        booster.save(f"{path}/booster")
        fill_values = dict.fromkeys(SERVED_INPUTS, training_sets.MISSING_VALUE_SENTINEL)
        spark = train_df.sparkSession
        return convert_saved_gbt_model(
            spark, f"{path}/booster", fill_values, booster.treeWeights
        )

    return publish_release(releases_folder, export_trees, statistics, encoders)
