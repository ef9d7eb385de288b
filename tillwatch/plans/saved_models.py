"""Evaluation of saved classifiers on held-out labelled exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models import classifiers
from tillwatch.models.boosting import fit_boosted
from tillwatch.models.cells import aggregate_examples
from tillwatch.models.logistic import DEFAULT_PENALTY, fit_logistic
from tillwatch.models.registry import ModelRegistry, Release
from tillwatch.models.training_sets import (
    build_linear_training_set,
    build_tree_training_set,
)
from tillwatch.operators import metrics
from tillwatch.operators.features import build_training_examples
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import parallel_map
from tillwatch.sinks.tables import save_table, save_tables
from tillwatch.sources.csv_exports import ingest_exports, read_export_lines
from tillwatch.sources.tables import read_table
from tillwatch.workspace import resolve_output_folder

MODELS = ("random_forest", "boosted_trees", "linear_svm", "logistic_regression")


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four classifiers on the full history, then save, reload and evaluate them on exports.

    Writes ``models/<name>`` and all outputs of ``evaluate_models``.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(history)
    examples = build_training_examples(history, statistics)
    tree_dataset = build_tree_training_set(examples)
    linear_dataset = build_linear_training_set(aggregate_examples(examples))

    def train_logistic_regression() -> PipelineModel:
        fitted = fit_logistic(linear_dataset, DEFAULT_PENALTY)
        return (
            fitted.pipeline
            if fitted
            else linear_dataset.fit(classifiers.logistic_regression())
        )

    trainers = {
        "random_forest": lambda: tree_dataset.fit(classifiers.random_forest()),
        "boosted_trees": lambda: fit_boosted(tree_dataset, classifiers.boosted_trees()),
        "linear_svm": lambda: linear_dataset.fit(classifiers.linear_svm()),
        "logistic_regression": train_logistic_regression,
    }

    def train_and_save(name: str) -> None:
        ModelRegistry(spark, f"{folder}/models/{name}").publish(
            trainers[name](), statistics
        )

    parallel_map(spark, train_and_save, trainers)
    return evaluate_models(spark, data_dir, f"{folder}/models", folder)


def evaluate_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Report precision, recall, F1, accuracy and exact AUC of saved models on labelled exports.

    ``models`` names subfolders of ``models_dir``; if any is missing, nothing is written. Writes
    ``exports`` (including quarantined lines), ``cases`` (each model's score and prediction per
    row), ``confusion_matrices`` and ``report``.
    """
    releases = parallel_map(
        spark,
        lambda name: ModelRegistry(spark, f"{models_dir}/{name}").newest(),
        models,
    )
    folder = resolve_output_folder(spark, output_dir)
    exports = ingest_exports(
        read_export_lines(spark, data_dir, csv_path), f"{folder}/exports"
    )
    scored_dfs = (
        _score_exports(exports, name, release)
        for name, release in zip(models, releases)
    )
    predictions = save_table(reduce(DataFrame.union, scored_dfs), f"{folder}/cases")

    def build_model_report(name: str) -> DataFrame:
        report = metrics.compute_classification_report(
            predictions.where(F.col("model") == name)
        )
        return report.select(F.lit(name).alias("model"), "*")

    auc_by_model = metrics.area_under_roc(predictions, ["model"]).select("model", "auc")
    report = reduce(DataFrame.union, map(build_model_report, models)).join(
        auc_by_model, "model", "left"
    )
    matrices = metrics.confusion_counts(predictions, ["model"])
    return save_tables(folder, report=report, confusion_matrices=matrices)["report"]


def _score_exports(exports: DataFrame, name: str, release: Release) -> DataFrame:
    examples = build_training_examples(exports, release.statistics, row_id="line_id")
    predictions = classifiers.predict(release.model, examples)
    score = F.col("margin" if "margin" in predictions.columns else "probability").alias(
        "score"
    )
    return predictions.select(
        F.lit(name).alias("model"), "line_id", "is_fraud", score, "prediction"
    )
