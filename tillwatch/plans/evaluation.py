"""Evaluate published predictions and stored models against the labelled history.

A transaction's prediction or score comes from the latest result message that contains one. Every
labelled row with a prediction or score is evaluated, so duplicate transactions count once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.features import DEFAULT_AS_OF_YEAR, is_usable
from tillwatch.functions.numbers import sum_where
from tillwatch.functions.times import month_start
from tillwatch.models.cells import aggregate_examples
from tillwatch.models.linear import score_with_models, load_linear_models
from tillwatch.models.trees import TreeModel
from tillwatch.operators import metrics
from tillwatch.operators.features import build_training_examples
from tillwatch.operators.latest import latest_per_key
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.running import with_preceding_sums
from tillwatch.plans.features import load_history_with_serving_features
from tillwatch.schemas import TIME
from tillwatch.sources.messages import decode_results
from tillwatch.sources.tables import read_table
from tillwatch.workspace import materialize


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the published predictions against the true labels."""
    return metrics.compute_confusion_matrix(load_labelled_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of the published predictions for each class."""
    return metrics.compute_classification_report(
        load_labelled_predictions(spark, data_dir)
    )


def accuracy_by_month_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction accuracy, fraud recall and missed fraud amount by month and category.

    Fraud is rare, so ``baseline_accuracy`` gives the accuracy of always predicting non-fraud.
    """
    is_fraud = F.col("is_fraud") == 1
    is_alerted = F.col("prediction") == 1
    row_count = F.count("*")
    fraud_count = F.count_if(is_fraud)
    true_positives = F.count_if(is_fraud & is_alerted)
    return (
        load_labelled_predictions(spark, data_dir)
        .groupBy(month_start(F.col(TIME)).alias("month_start"), "category")
        .agg(
            row_count.alias("cases"),
            fraud_count.alias("frauds"),
            true_positives.alias("caught"),
            (F.count_if(is_fraud == is_alerted) / row_count).alias("accuracy"),
            ((row_count - fraud_count) / row_count).alias("baseline_accuracy"),
            F.try_divide(true_positives, fraud_count).alias("recall"),
            sum_where(is_fraud & ~is_alerted, F.col("amt")).alias("missed_amount"),
        )
    )


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of the published fraud probabilities."""
    return metrics.area_under_roc(load_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, precision and true and false positive counts at every threshold."""
    return metrics.threshold_counts(load_labelled_scores(spark, data_dir)).selectExpr(
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def best_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alert threshold that maximises F1 for each category with fraud.

    Ties are broken by the highest threshold, since it raises the fewest alerts.
    """
    thresholds = metrics.threshold_counts(
        load_labelled_scores(spark, data_dir), ["category"]
    )
    candidates = thresholds.where("tp + fn > 0").selectExpr(
        "category", "threshold", "tp", "fp", "fn", "2 * tp / (2 * tp + fp + fn) AS f1"
    )
    return latest_per_key(candidates, ["category"], ["f1", "threshold"])


def cheapest_alert_threshold(
    spark: SparkSession,
    data_dir: str,
    alert_costs: Sequence[float] = (1.0, 10.0, 100.0),
) -> DataFrame:
    """Select the alert threshold that maximises net savings for each per-alert handling cost.

    ``saving`` is the detected fraud amount minus the cost of all alerts. A negative value means
    that no threshold breaks even. Ties are broken by the highest threshold.
    """
    by_score = (
        load_labelled_scores(spark, data_dir)
        .groupBy(F.col("score").alias("threshold"))
        .agg(
            F.count("*").alias("cases"),
            sum_where(F.col("is_fraud") == 1, F.col("amt")).alias("amount"),
        )
    )
    sum_columns = {"cases_above": "cases", "amount_above": "amount"}
    outcomes = with_preceding_sums(
        by_score, [], [F.desc("threshold")], sum_columns
    ).select(
        F.explode(F.lit([float(cost) for cost in alert_costs])).alias("alert_cost"),
        "threshold",
        F.expr("cases_above + cases AS alerts"),
        F.expr("amount_above + amount AS caught_amount"),
    )
    candidates = outcomes.selectExpr(
        "*", "round(caught_amount - alerts * alert_cost, 2) AS saving"
    )
    return latest_per_key(candidates, ["alert_cost"], ["saving", "threshold"])


def probability_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compute the calibration curve of the published probabilities over equal-width bins.

    A bin is well calibrated when ``mean_probability`` is close to ``fraud_rate``. ``brier`` is the
    Brier score (mean squared error).
    """
    probability = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    bin_index = F.least(F.floor(probability * bands), F.lit(bands - 1))
    return (
        load_labelled_scores(spark, data_dir)
        .groupBy((bin_index / bands).alias("band_start"))
        .agg(
            F.count("*").alias("cases"),
            F.sum("is_fraud").alias("frauds"),
            F.avg(probability).alias("mean_probability"),
            F.avg("is_fraud").alias("fraud_rate"),
            F.avg((probability - F.col("is_fraud")) ** 2).alias("brier"),
        )
    )


def compare_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored linear models on the history by confusion counts, accuracy and AUC."""
    models = load_linear_models(spark, data_dir)
    aggregated_examples = aggregate_examples(
        build_training_examples(read_table(spark, data_dir, "card_transactions"))
    )
    scores = score_with_models(aggregated_examples, models).withColumnRenamed(
        "margin", "score"
    )
    model_names = read_table(spark, data_dir, "linear_models").select("model_name")
    model_metrics = model_names.join(
        metrics.compute_binary_metrics(scores, 0.0, ["model_name"]),
        "model_name",
        "left",
    )
    return model_metrics.fillna(0, ["tn", "fp", "fn", "tp"])


def challenge_served_model(
    spark: SparkSession, data_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR
) -> DataFrame:
    """Compare the served tree model (champion) with each stored linear model (challenger).

    Both score the same labelled rows, so only their disagreements matter. ``mcnemar_z`` is
    McNemar's test statistic: the challenger is significantly more accurate above 2, and
    significantly less accurate below -2.
    """
    examples = load_history_with_serving_features(spark, data_dir, as_of_year).where(
        is_usable()
    )
    champion_predictions = (
        TreeModel.stored(spark, data_dir).score(examples).drop("margin")
    )
    paired_predictions = score_with_models(
        champion_predictions, load_linear_models(spark, data_dir)
    )
    is_fraud = F.col("is_fraud") == 1
    only_challenger_alerts = F.col("prediction") > F.col("predictions")
    only_champion_alerts = F.col("prediction") < F.col("predictions")
    disagreements = paired_predictions.groupBy("model_name").agg(
        F.count("*").alias("cases"),
        F.count_if(is_fraud & only_challenger_alerts).alias("frauds_gained"),
        F.count_if(is_fraud & only_champion_alerts).alias("frauds_lost"),
        F.count_if(~is_fraud & only_champion_alerts).alias("false_alerts_spared"),
        F.count_if(~is_fraud & only_challenger_alerts).alias("false_alerts_added"),
    )
    wins = F.col("frauds_gained") + F.col("false_alerts_spared")
    losses = F.col("frauds_lost") + F.col("false_alerts_added")
    return disagreements.withColumn(
        "mcnemar_z", F.try_divide(wins - losses, F.sqrt(wins + losses))
    )


def load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled transactions that have a published prediction, added as ``prediction``."""
    return _join_labels_to_results(spark, data_dir, "predictions", "prediction")


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled transactions that have a published probability, added as ``score``."""
    return _join_labels_to_results(spark, data_dir, "probability", "score")


def _join_labels_to_results(
    spark: SparkSession, data_dir: str, field: str, output_col: str
) -> DataFrame:
    order_by = ["publish_time", "message_id"]
    messages = read_table(spark, data_dir, "result_messages", spread=True)
    results = decode_results(messages, "trans_num", field)
    valid_results = results.select(
        "trans_num", *order_by, F.col(field).alias(output_col)
    ).dropna()
    latest = materialize(
        latest_per_key(valid_results, ["trans_num"], order_by).drop(*order_by)
    )
    labelled = read_table(spark, data_dir, "card_transactions").where(
        "is_fraud IN (0, 1)"
    )
    return join_lookups(
        labelled, Lookup(latest, "trans_num"), spread_by="id", how="inner"
    )
