"""Model-agnostic classification metrics with optional grouping.

Each input row is a sample with the true label ``is_fraud`` (0 or 1) and a ``prediction`` or a
``score``. An optional ``weight`` column gives the number of samples the row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import sum_where
from tillwatch.operators.running import with_preceding_sums

# Confusion matrix cells as (label, prediction); fraud is the positive class.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and ``accuracy`` per group."""
    cell_counts = [
        sum_where(
            (F.col("is_fraud") == label) & (F.col("prediction") == prediction),
            _weight(predictions),
        ).alias(name)
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    return predictions.groupBy(*group_cols).agg(*cell_counts).select("*", _accuracy())


def compute_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return one row per observed label, with a count column for each predicted class."""
    return predictions.groupBy("is_fraud").agg(
        *(
            sum_where(F.col("prediction") == prediction, _weight(predictions)).alias(
                f"pred_{prediction}"
            )
            for prediction in (0, 1)
        )
    )


def compute_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 for both labels. Division by zero gives null."""
    by_label = confusion_counts(predictions).selectExpr(
        "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
        " AS (label, support, predicted, correct)",
        "accuracy",
    )
    return by_label.selectExpr(
        "* EXCEPT (accuracy)",
        "try_divide(correct, predicted) AS precision",
        "try_divide(correct, support) AS recall",
        "try_divide(2 * correct, support + predicted) AS f1",
        "accuracy",
    )


def threshold_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group with each distinct score as ``threshold``, unbinned.

    ``positives`` and ``negatives`` count the samples with exactly that score. ``tp``, ``fp``,
    ``fn`` and ``tn`` are the confusion matrix for predicting fraud at or above it.
    """
    by_score = predictions.groupBy(*group_cols, F.col("score").alias("threshold")).agg(
        sum_where(F.col("is_fraud") == 1, _weight(predictions)).alias("positives"),
        sum_where(F.col("is_fraud") == 0, _weight(predictions)).alias("negatives"),
    )
    sums_above = {"positives_above": "positives", "negatives_above": "negatives"}
    totals = {"all_positives": "positives", "all_negatives": "negatives"}
    return (
        with_preceding_sums(
            by_score, group_cols, [F.desc("threshold")], sums_above, totals
        )
        .selectExpr(
            "*",
            "positives_above + positives AS tp",
            "negatives_above + negatives AS fp",
        )
        .selectExpr("*", "all_positives - tp AS fn", "all_negatives - fp AS tn")
        .drop(*sums_above, *totals)
    )


def area_under_roc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group.

    AUC is the probability that a positive scores higher than a negative, with ties counting half.
    """
    counts = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("positives", "negatives")
    )
    return (
        threshold_counts(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(*counts, _auc())
    )


def compute_binary_metrics(
    predictions: DataFrame, alert_threshold: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy and ``auc`` per group.

    Scores strictly above ``alert_threshold`` are predicted as fraud.
    """
    is_alert = F.col("threshold") > alert_threshold
    cell_counts = [
        sum_where(
            is_alert == bool(prediction), F.col("positives" if label else "negatives")
        )
        for label, prediction in _CONFUSION_CELLS.values()
    ]
    counts = (
        threshold_counts(predictions, group_cols)
        .groupBy(*group_cols)
        .agg(*cell_counts, _auc())
    )
    return counts.toDF(*group_cols, *_CONFUSION_CELLS, "auc").select(
        *group_cols, *_CONFUSION_CELLS, _accuracy(), "auc"
    )


def _accuracy() -> Column:
    return F.expr("try_divide(tp + tn, tn + fp + fn + tp) AS accuracy")


def _auc() -> Column:
    # Use doubles: pair counts overflow 64-bit integers long before sample counts do.
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("tp") - F.col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(concordant_pairs, total_pairs).alias("auc")


def _weight(predictions: DataFrame) -> Column:
    return F.col("weight") if "weight" in predictions.columns else F.lit(1)
