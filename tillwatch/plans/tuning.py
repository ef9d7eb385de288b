"""Hyperparameter tuning and backtesting.

Each job prepares its training sets once, and then fits the candidate models in parallel.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.features import is_usable, late_night
from tillwatch.functions.numbers import flag, sigmoid, sum_where
from tillwatch.functions.times import month_start
from tillwatch.models import classifiers
from tillwatch.models.cells import aggregate_examples
from tillwatch.models.forests import predict_to_depth
from tillwatch.models.logistic import fit_logistic
from tillwatch.models.registry import ModelRegistry
from tillwatch.models.training_sets import (
    TrainingSet,
    build_linear_training_set,
    build_tree_training_set,
)
from tillwatch.operators.features import build_training_examples
from tillwatch.operators.lookup import Lookup, join_lookups
from tillwatch.operators.metrics import area_under_roc
from tillwatch.operators.point_in_time import compute_prior_amount_stats_by_month
from tillwatch.operators.splitting import assign_fold
from tillwatch.operators.statistics import (
    COMMON_MERCHANT_MIN_TRANSACTIONS,
    FeatureStatistics,
    amount_features,
)
from tillwatch.parallel import parallel_map
from tillwatch.schemas import TIME
from tillwatch.sinks.tables import save_table
from tillwatch.sources.tables import create_small_dataframe, read_table
from tillwatch.workspace import materialize, resolve_output_folder

_TUNING_SCHEMA = {
    "penalty": "double",
    "train_rows": "bigint",
    "validation_rows": "bigint",
    "train_log_loss": "double",
    "validation_log_loss": "double",
    "chosen": "boolean",
}

_CROSS_VALIDATION_SCHEMA = {
    **dict.fromkeys(("num_trees", "max_depth", "fold"), "int"),
    **dict.fromkeys(
        ("usable_rows", "usable_frauds", "fold_rows", "fold_frauds"), "bigint"
    ),
    "auc": "double",
    "chosen": "boolean",
}

_BACKTEST_SCHEMA = {
    "month_start": "date",
    **dict.fromkeys(("train_rows", "test_rows", "test_frauds"), "bigint"),
    "log_loss": "double",
    "expected_frauds": "double",
}


def tune_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_from: str = "2024-05-01",
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
) -> DataFrame:
    """Tune the logistic regression penalty on a time-based split, and save the best model.

    Rows on or after ``validate_from`` form the validation set, and all others the training set.
    Selects the lowest validation log loss, breaking ties by the larger penalty. The best model is
    refitted on all rows and written as ``model``. Returns an empty DataFrame if the validation set
    is empty or the training set does not contain both classes.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(transactions)
    is_recent = F.coalesce(
        F.col(TIME) >= F.lit(validate_from).cast("timestamp_ntz"), F.lit(False)
    )
    examples = build_training_examples(transactions, statistics)
    weighted_examples = aggregate_examples(examples, is_recent.alias("validates"))
    is_validation = F.col("validates")
    weight = F.col("weight")
    training_set = build_linear_training_set(weighted_examples.where(~is_validation))

    def evaluate_penalty(penalty: float) -> Row | None:
        fitted = fit_logistic(training_set, penalty)
        if fitted is None:
            return None
        return weighted_examples.agg(
            F.lit(float(penalty)).alias("penalty"),
            sum_where(~is_validation, weight),
            sum_where(is_validation, weight),
            fitted.mean_log_loss(~is_validation),
            fitted.mean_log_loss(is_validation).alias("loss"),
        ).collect()[0]

    trials = parallel_map(spark, evaluate_penalty, penalties)
    if any(trial is None or trial.loss is None for trial in trials):
        return create_small_dataframe(spark, [], _TUNING_SCHEMA)
    best_trial = min(trials, key=lambda trial: (trial.loss, -trial.penalty))
    folder = resolve_output_folder(spark, output_dir)
    refitted = fit_logistic(
        build_linear_training_set(weighted_examples), best_trial.penalty
    )
    ModelRegistry(spark, f"{folder}/model").publish(refitted.pipeline, statistics)
    report = create_small_dataframe(
        spark, [(*trial, trial is best_trial) for trial in trials], _TUNING_SCHEMA
    )
    return save_table(report, f"{folder}/report")


def cross_validate_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = (20, 100),
    depths: Sequence[int] = (3, 5),
    folds: int = 3,
) -> DataFrame:
    """Tune the random forest's tree count and depth by cross-validation on the exact AUC.

    Returns one row per parameter combination and validation fold. Selects the highest mean AUC,
    breaking ties by fewer trees, then lower depth. The best model is refitted on all rows and
    written as ``model``. Each tree count is trained once per fold at the maximum depth; shallower
    forests are evaluated by truncating its trees.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    statistics = FeatureStatistics.fit(transactions)
    examples = build_training_examples(transactions, statistics).withColumn(
        "fold", assign_fold("id", folds)
    )
    weighted_examples = aggregate_examples(examples, "fold")
    param_grid = sorted(product(sizes, depths))
    trials = list(product(param_grid, range(folds)))
    max_depth = max(depths)

    def fit_and_score_fold(
        training_set: TrainingSet, fold: int, num_trees: int
    ) -> DataFrame:
        forest = training_set.fit(classifiers.random_forest(num_trees, max_depth))
        validation_df = weighted_examples.where(f"fold = {fold}")

        def score_at_depth(depth: int) -> DataFrame:
            if depth == max_depth:
                scored_df = classifiers.predict(forest, validation_df)
            else:
                scored_df = predict_to_depth(forest.stages[-1], validation_df, depth)
            trial_expr = f"{trials.index(((num_trees, depth), fold))} AS trial"
            return scored_df.selectExpr(
                trial_expr, "is_fraud", "weight", "probability AS score"
            )

        return reduce(DataFrame.union, map(score_at_depth, set(depths)))

    # Forest training caches a count per row and tree, so run folds sequentially to limit memory use.
    score_dfs = []
    for fold in range(folds):
        training_set = build_tree_training_set(examples.where(f"fold != {fold}"))
        score_dfs += parallel_map(
            spark, partial(fit_and_score_fold, training_set, fold), set(sizes)
        )
    scores = reduce(DataFrame.union, score_dfs)
    trial_metrics = dict.fromkeys(trials, (0, 0, None))
    for trial_index, fraud_count, non_fraud_count, auc in area_under_roc(
        scores, ["trial"]
    ).collect():
        trial_metrics[trials[trial_index]] = (
            fraud_count + non_fraud_count,
            fraud_count,
            auc,
        )

    def mean_auc(params: tuple[int, int]) -> float:
        fold_aucs = (trial_metrics[params, fold][2] for fold in range(folds))
        return fmean(
            [fold_auc for fold_auc in fold_aucs if fold_auc is not None] or [-1.0]
        )

    best_params = max(param_grid, key=mean_auc)
    folder = resolve_output_folder(spark, output_dir)
    refitted = classifiers.fit(classifiers.random_forest(*best_params), examples)
    ModelRegistry(spark, f"{folder}/model").publish(refitted, statistics)

    usable_counts = [
        sum(trial_metrics[best_params, fold][i] for fold in range(folds))
        for i in (0, 1)
    ]
    rows = [
        (*params, fold, *usable_counts, *metrics, params == best_params)
        for (params, fold), metrics in trial_metrics.items()
    ]
    return save_table(
        create_small_dataframe(spark, rows, _CROSS_VALIDATION_SCHEMA),
        f"{folder}/report",
    )


def backtest_by_month(
    spark: SparkSession, data_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Backtest monthly retraining: fit on all earlier months, and evaluate on the next.

    The amount statistics and merchant counts are refitted too, to avoid leakage from the test
    month. A month is skipped unless the earlier months contain both classes.
    """
    transactions = read_table(spark, data_dir, "card_transactions")
    usable_df = transactions.where(is_usable() & F.col(TIME).isNotNull())
    weighted_examples = _aggregate_by_month(
        usable_df.withColumn("month", month_start(F.col(TIME)))
    )
    prior_stats_df = compute_prior_amount_stats_by_month(weighted_examples).where(
        "past_amounts > 0"
    )
    monthly_stats = prior_stats_df.select("month", "past_mean", "past_stddev").collect()
    results = parallel_map(
        spark,
        lambda row: _backtest_month(weighted_examples, *row, penalty),
        monthly_stats,
    )
    return create_small_dataframe(
        spark, [result for result in results if result], _BACKTEST_SCHEMA
    )


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    """Aggregate rows into weighted examples from which features can be derived as of any month.

    The merchant is replaced by ``common_after``: the month in which its cumulative transaction
    count reached the common-merchant threshold, or null if it never did. A null merchant is always
    treated as common.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("merchant").orderBy("month")
    )
    common_merchants = (
        df.where(F.col("merchant").isNotNull())
        .groupBy("merchant", "month")
        .count()
        .withColumn("so_far", cumulative_count)
        .where(F.col("so_far") >= COMMON_MERCHANT_MIN_TRANSACTIONS)
        .groupBy("merchant")
        .agg(F.min("month").alias("became_common"))
    )
    common_after = F.nvl2("merchant", "became_common", F.to_date(F.lit("0000-01-01")))
    joined_df = join_lookups(
        df, Lookup(materialize(common_merchants), "merchant"), spread_by="id"
    )
    return aggregate_examples(
        joined_df,
        "month",
        common_after.alias("common_after"),
        late_night().alias("late_night_transaction"),
        inputs=["amt"],
    )


def _backtest_month(
    weighted_examples: DataFrame,
    month: datetime.date,
    mean: float,
    stddev: float | None,
    penalty: float,
) -> tuple | None:
    test_month = F.to_date(F.lit(month.isoformat()))
    is_train = F.col("month") < test_month
    is_test = F.col("month") == test_month
    weight = F.col("weight")
    features_df = weighted_examples.withColumns(
        {
            **amount_features(F.lit(mean), F.lit(stddev).cast("double")),
            "uncommon_merchant": 1 - flag(F.col("common_after") < test_month),
        }
    )
    fitted = fit_logistic(
        build_linear_training_set(features_df.where(is_train)), penalty
    )
    if fitted is None:
        return None
    metrics_df = features_df.agg(
        sum_where(is_train, weight),
        sum_where(is_test, weight),
        sum_where(is_test, weight * F.col("is_fraud")),
        fitted.mean_log_loss(is_test),
        sum_where(is_test, weight * sigmoid(fitted.linear.margin())),
    )
    return (month, *metrics_df.collect()[0])
