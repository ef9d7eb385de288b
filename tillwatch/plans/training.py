"""Train fraud classifiers on the labelled transaction history.

Each model is saved with the feature statistics used to compute its flags, so the scorer in
``streaming.serving`` can serve any model folder that these jobs write.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, batch_features, is_labelled
from tillwatch.models import classifiers, training_sets
from tillwatch.models.cells import aggregate_examples
from tillwatch.models.logistic import DEFAULT_PENALTY, fit_logistic
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.releases import load_release_artifacts, train_and_release
from tillwatch.models.trees import TreeModel
from tillwatch.operators.encoding import LabelCodes
from tillwatch.operators.features import build_training_examples, with_serving_features
from tillwatch.operators.metrics import confusion_counts
from tillwatch.operators.splitting import assign_split
from tillwatch.operators.statistics import FeatureStatistics
from tillwatch.parallel import parallel_map, run_concurrently
from tillwatch.plans.features import BATCH_FEATURES
from tillwatch.schemas import MODEL_INPUTS
from tillwatch.sinks.folders import Folder
from tillwatch.sinks.tables import save_table
from tillwatch.sources.csv_exports import ingest_exports, read_export_lines
from tillwatch.sources.tables import create_small_dataframe, read_table
from tillwatch.workspace import resolve_output_folder

# Exclude the z-score: it orders rows exactly as the amount does, so the two would split importance.
_RANKED_INPUTS = (
    "amt",
    *(name for name in BATCH_FEATURES if name not in ("amt_zscore", "time_duration")),
)

_COMPARISON_SCHEMA = {
    "model": "string",
    **dict.fromkeys(
        ("usable_rows", "train_rows", "test_rows", "tn", "fp", "fn", "tp"), "bigint"
    ),
    "accuracy": "double",
}


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Run the batch trainer: load CSV, derive features, split, train three models, and report.

    Reads the table ``export_lines``, or the files at ``csv_path``. All models use the same 80/20
    train/test split. Writes ``exports`` with its quarantined rows, ``models/<name>``, and each
    model's confusion matrix and accuracy as ``report``.
    """
    folder = resolve_output_folder(spark, output_dir)
    transactions = ingest_exports(
        read_export_lines(spark, data_dir, csv_path), f"{folder}/exports"
    )
    statistics = FeatureStatistics.fit(transactions)
    examples = build_training_examples(
        transactions, statistics, row_id="line_id"
    ).withColumn("split", assign_split("line_id"))
    weighted_examples = aggregate_examples(examples, "split")
    usable_count = weighted_examples.agg(F.sum("weight")).collect()[0][0]
    candidates = {
        "boosted_trees": classifiers.boosted_trees(),
        "random_forest": classifiers.random_forest(),
        "linear_svm": classifiers.linear_svm(),
    }

    def train_and_evaluate(name: str) -> tuple:
        model = classifiers.fit(
            candidates[name], examples.where("split = 'train'"), "line_id"
        )
        ModelRegistry(spark, f"{folder}/models/{name}").publish(model, statistics)
        test_predictions = classifiers.predict(
            model, weighted_examples.where("split = 'test'")
        )
        *matrix, accuracy = confusion_counts(test_predictions).collect()[0]
        return (
            name,
            usable_count,
            usable_count - sum(matrix),
            sum(matrix),
            *matrix,
            accuracy,
        )

    report = create_small_dataframe(
        spark, parallel_map(spark, train_and_evaluate, candidates), _COMPARISON_SCHEMA
    )
    return save_table(report, f"{folder}/report")


def random_forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a random forest of 100 trees on 80% of the history, and score every usable row.

    Writes ``model``, and the confusion matrix and accuracy on the other 20% as ``test_metrics``.
    """
    return _train_and_predict(spark, data_dir, output_dir, classifiers.random_forest())


def boosted_trees_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train 100 gradient-boosted trees on 80% of the history, and score every usable row.

    Writes ``model``, and the confusion matrix and accuracy on the other 20% as ``test_metrics``.
    """
    return _train_and_predict(spark, data_dir, output_dir, classifiers.boosted_trees())


def linear_svm_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear support vector classifier on 80% of the history, and score every usable row.

    Writes ``model``, and the confusion matrix and accuracy on the other 20% as ``test_metrics``.
    """
    return _train_and_predict(spark, data_dir, output_dir, classifiers.linear_svm())


def logistic_regression_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on 80% of the history, and score every usable row.

    Writes ``model``, and the confusion matrix and accuracy on the other 20% as ``test_metrics``.
    """
    return _train_and_predict(
        spark, data_dir, output_dir, classifiers.logistic_regression()
    )


def logistic_regression_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit a ridge logistic regression of fraud on the four inputs, and return its coefficients.

    Coefficients are on the original feature scale. Writes ``model``, and the convergence status,
    iteration count and objective as ``convergence``. Returns an empty DataFrame if only one class
    is present.
    """
    folder = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(transactions)
    weighted_examples = aggregate_examples(
        build_training_examples(transactions, statistics)
    )
    terms = []
    if fitted := fit_logistic(
        training_sets.build_linear_training_set(weighted_examples), penalty
    ):
        ModelRegistry(spark, f"{folder}/model").publish(fitted.pipeline, statistics)
        convergence = create_small_dataframe(
            spark,
            [(fitted.converged, fitted.iterations, fitted.objective)],
            {"converged": "boolean", "iterations": "int", "objective": "double"},
        )
        save_table(convergence, f"{folder}/convergence")
        terms = [("intercept", fitted.linear.intercept), *fitted.linear.weights.items()]
    return create_small_dataframe(
        spark, terms, {"term": "string", "coefficient": "double"}
    )


def train_serving_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 30,
    max_depth: int = 4,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> DataFrame:
    """Retrain the boosted-tree model on the serving features and export it in the serving format.

    Writes a new version of ``release``, which holds ``model_trees.parquet``, ``statistics`` and
    ``encoders``; the online jobs take its path as ``release_dir``. Then scores every labelled row
    with the serving code and those artifacts, and writes ``test_metrics``.
    """
    folder = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    labelled_df = transactions.where(is_labelled()).withColumn(
        "split", assign_split("id")
    )
    encoders = LabelCodes.stored(spark, data_dir)
    statistics = FeatureStatistics.fit(transactions)
    train_df = labelled_df.where("split = 'train'")
    releases = Folder(spark, f"{folder}/release")
    release_dir = train_and_release(
        releases, train_df, statistics, encoders, iterations, max_depth, as_of_year
    )
    features_df = with_serving_features(
        labelled_df, *load_release_artifacts(spark, release_dir), "id", as_of_year
    )
    scored_df = TreeModel.stored(spark, release_dir).score(features_df)
    predictions = save_table(
        scored_df.selectExpr(
            "id", "is_fraud", "split", "probability", "predictions AS prediction"
        ),
        f"{folder}/predictions",
    )
    save_table(
        confusion_counts(predictions.where("split = 'test'")), f"{folder}/test_metrics"
    )
    return predictions


def forest_feature_importance(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Rank the amount and the engineered features by their importance in a random forest.

    The forest is fitted on the training split and may use every feature, so the ranking also shows
    what the four standard inputs (``model_input``) leave out. ``importance`` is the feature's share
    of the forest's total impurity reduction.
    """
    examples = build_training_examples(read_table(spark, data_dir, "card_transactions"))
    train_df = examples.where(assign_split("id") == "train").withColumns(
        batch_features(as_of_year)
    )
    model = training_sets.build_tree_training_set(train_df, _RANKED_INPUTS).fit(
        classifiers.random_forest()
    )
    importances = dict(
        zip(_RANKED_INPUTS, model.stages[-1].featureImportances.toArray().tolist())
    )
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_dataframe(
        spark,
        [
            (rank, name, importances[name], name in MODEL_INPUTS)
            for rank, name in enumerate(ranking, 1)
        ],
        {
            "place": "int",
            "feature": "string",
            "importance": "double",
            "model_input": "boolean",
        },
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None, classifier: Estimator
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(transactions)
    examples = build_training_examples(transactions, statistics).select(
        "id", "is_fraud", assign_split("id").alias("split"), *MODEL_INPUTS
    )
    model = classifiers.fit(classifier, examples.where("split = 'train'"))
    test_predictions = classifiers.predict(model, examples.where("split = 'test'"))
    run_concurrently(
        spark,
        lambda: ModelRegistry(spark, f"{folder}/model").publish(model, statistics),
        lambda: save_table(
            confusion_counts(test_predictions), f"{folder}/test_metrics"
        ),
    )
    return classifiers.predict(model, examples).drop(*MODEL_INPUTS)
