"""Evaluate trained models on held-out data and against reference optima computed without Spark."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import VectorAssembler

from tests.optima import (
    min_hinge_loss,
    logistic_optimum,
    mean_hinge_loss,
    mean_log_loss,
)
from tests.support import (
    pairwise_auc,
    run_sql,
    read_table_rows,
    write_tables,
    read_output_rows,
)
from tillwatch.models import classifiers
from tillwatch.models.registry import ModelRegistry
from tillwatch.operators.duckdb_sql import with_flags
from tillwatch.operators.splitting import assign_split
from tillwatch.plans import saved_models, training, tuning
from tillwatch.plans.duckdb_sql import FEATURE_MATRIX, LOADED_EXPORTS
from tillwatch.plans.features import feature_matrix
from tillwatch.schemas import MODEL_INPUTS, TIME

INPUTS = list(MODEL_INPUTS)


def load_examples(data_dir):
    sql = f"""SELECT m.*, {TIME} AS time, merchant
              FROM ({FEATURE_MATRIX}) m JOIN card_transactions USING (id) ORDER BY id"""
    return run_sql(sql, data_dir).to_pandas()


def to_features_and_labels(examples):
    return examples[INPUTS].to_numpy(float), examples.is_fraud.to_numpy()


def join_inputs(predictions_df, data_dir):
    predictions = predictions_df.toPandas()
    examples = load_examples(data_dir)
    assert sorted(predictions.id) == list(examples.id)
    return predictions.merge(examples, on=["id", "is_fraud"], validate="1:1")


def assert_beats_baselines(predictions, output_dir, score_col, auc_gain):
    test = predictions[predictions.split == "test"]
    assert (
        abs(len(test) - 0.2 * len(predictions)) < 5 * (0.16 * len(predictions)) ** 0.5
    )
    accuracy = (test.prediction == test.is_fraud).mean()
    assert accuracy > 1 - test.is_fraud.mean()
    with_amount = test[test.amt.notna()]
    baseline_auc = pairwise_auc(with_amount.is_fraud, with_amount.amt)
    assert pairwise_auc(test.is_fraud, test[score_col]) > baseline_auc + auc_gain
    (metrics,) = read_output_rows(output_dir / "test_metrics")
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert metrics["tp"] == (test.prediction & test.is_fraud).sum()


@pytest.mark.parametrize(
    "job", [training.random_forest_predictions, training.boosted_trees_predictions]
)
def test_tree_models_beat_baselines_and_are_saved(spark, medium_data, tmp_path, job):
    predictions = join_inputs(job(spark, medium_data, str(tmp_path)), medium_data)
    assert_beats_baselines(predictions, tmp_path, "probability", auc_gain=0.02)
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert predictions.groupby(INPUTS).probability.nunique().max() == 1

    model = ModelRegistry(spark, f"{tmp_path}/model").newest().model
    assert len(model.stages[-1].treeWeights) == 100
    rescored = classifiers.predict(model, feature_matrix(spark, medium_data)).toPandas()
    assert dict(zip(rescored.id, rescored.probability)) == dict(
        zip(predictions.id, predictions.probability)
    )


def test_linear_svm_approaches_minimum_hinge_loss(spark, medium_data, tmp_path):
    result = training.linear_svm_predictions(spark, medium_data, str(tmp_path))
    predictions = join_inputs(result, medium_data)
    assert_beats_baselines(predictions, tmp_path, "margin", auc_gain=0)
    train = predictions[predictions.split == "train"]
    assert mean_hinge_loss(train.margin, train.is_fraud) < 1.02 * min_hinge_loss(
        *to_features_and_labels(train)
    )


def test_logistic_regression_beats_baselines(spark, medium_data, tmp_path):
    result = training.logistic_regression_predictions(spark, medium_data, str(tmp_path))
    assert_beats_baselines(
        join_inputs(result, medium_data), tmp_path, "probability", auc_gain=0
    )


def test_forest_ignores_test_labels_and_row_order(spark, small_data, tmp_path):
    first = training.random_forest_predictions(spark, small_data).collect()
    flipped = {row.id: 1 - row.is_fraud for row in first if row.split == "test"}
    rows = read_table_rows(small_data, "card_transactions")
    changed = [
        {**row, "is_fraud": flipped.get(row["id"], row["is_fraud"])}
        for row in rows[::-1]
    ]
    data_dir = write_tables(tmp_path, card_transactions=changed)
    second = training.random_forest_predictions(spark, data_dir).collect()
    assert {row.id: row.probability for row in second} == {
        row.id: row.probability for row in first
    }


@pytest.mark.parametrize(
    "amount",
    [
        "IF(is_fraud = 1, 1.0, array(9.99, 19.99, 49.99)[id % 3])",
        "IF(is_fraud = 1, 999, 1000)",
    ],
    ids=["rare amount", "close amounts"],
)
@pytest.mark.parametrize(
    "learner, plain",
    [
        (
            classifiers.random_forest,
            lambda: RandomForestClassifier(numTrees=100, seed=42),
        ),
        (
            lambda: classifiers.boosted_trees(5),
            lambda: GBTClassifier(maxIter=5, seed=42),
        ),
    ],
    ids=["forest", "boosted"],
)
def test_tree_models_match_mllib_auc_when_amount_is_predictive(
    spark, amount, learner, plain
):
    labelled_df = spark.range(20_000).selectExpr("id", "int(id % 50 = 0) AS is_fraud")
    df = labelled_df.selectExpr(
        "*", f"double({amount}) AS amt", *(f"0 AS {n}" for n in INPUTS[1:])
    )
    train_df, test_df = (
        df.where(assign_split("id") == split) for split in ("train", "test")
    )
    predictions = classifiers.predict(
        classifiers.fit(learner(), train_df), test_df
    ).toPandas()
    assert (
        predictions.prediction == predictions.is_fraud
    ).mean() > 1 - predictions.is_fraud.mean()

    assemble = VectorAssembler(inputCols=INPUTS, outputCol="features").transform
    expected_df = (
        plain()
        .setLabelCol("is_fraud")
        .fit(assemble(train_df))
        .transform(assemble(test_df))
    )
    auc = BinaryClassificationEvaluator(labelCol="is_fraud", numBins=0).evaluate(
        expected_df
    )
    assert pairwise_auc(predictions.is_fraud, predictions.probability) == pytest.approx(
        auc, abs=0.01
    )


@pytest.mark.parametrize(
    "learner, output",
    [
        (lambda: classifiers.random_forest(num_trees=5), "probability"),
        (lambda: classifiers.boosted_trees(iterations=3), "probability"),
        (classifiers.logistic_regression, "probability"),
        (lambda: classifiers.linear_svm().setMaxIter(5), "rawPrediction"),
    ],
    ids=["forest", "boosted", "logistic", "svm"],
)
def test_predictions_match_mllib(spark, awkward_data, learner, output):
    examples = feature_matrix(spark, awkward_data)
    model = classifiers.fit(learner(), examples)
    mllib_rows = model.transform(examples).collect()
    expected = {
        row.id: pytest.approx((row[output][1], row.prediction)) for row in mllib_rows
    }
    assert {
        row.id: row[-2:] for row in classifiers.predict(model, examples).collect()
    } == expected


def test_batch_trainer_compares_three_models_on_same_split(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    report = training.train_and_compare_models(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    exported = run_sql(LOADED_EXPORTS, data_dir).to_pandas()
    assert sorted(report.model) == ["boosted_trees", "linear_svm", "random_forest"]
    is_usable = exported.amt.notna() & exported.is_fraud.isin([0, 1])
    assert set(report.usable_rows) == {is_usable.sum()}
    assert (report.train_rows + report.test_rows == report.usable_rows).all()
    assert (report.tn + report.fp + report.fn + report.tp == report.test_rows).all()
    assert (report.tp + report.fn).nunique() == 1 and (
        report.tp + report.fn >= 100
    ).all()
    assert (report.accuracy > (report.tn + report.fp) / report.test_rows).all()
    assert all(
        ModelRegistry(spark, f"{tmp_path}/models/{name}").has(0)
        for name in report.model
    )
    assert read_output_rows(tmp_path / "exports/version=0/status=quarantined")


def test_saved_model_metrics_match_mllib_evaluators(spark, small_data, tmp_path):
    report = saved_models.evaluate_saved_models(
        spark, small_data, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in report) == sorted(
        product(saved_models.MODELS, (0, 1))
    )
    sql = f"""SELECT {", ".join(INPUTS)}, is_fraud AS label FROM ({with_flags(LOADED_EXPORTS)})
              WHERE amt IS NOT NULL AND is_fraud IN (0, 1)"""
    eval_df = spark.createDataFrame(run_sql(sql, small_data)).coalesce(1)
    for row in report:
        model = ModelRegistry(spark, f"{tmp_path}/models/{row.model}").newest().model
        predictions_df = model.transform(eval_df)
        evaluator = MulticlassClassificationEvaluator(metricLabel=row.label)
        metric_names = (
            "precisionByLabel",
            "recallByLabel",
            "fMeasureByLabel",
            "accuracy",
        )
        expected = [
            evaluator.setMetricName(name).evaluate(predictions_df)
            for name in metric_names
        ]
        expected.append(
            BinaryClassificationEvaluator(numBins=0).evaluate(predictions_df)
        )
        assert [value or 0 for value in row[5:]] == pytest.approx(expected)
    assert sum(row.support for row in report) == 4 * eval_df.count()
    assert len(read_output_rows(tmp_path / "cases")) == 4 * eval_df.count()
    assert len(read_output_rows(tmp_path / "confusion_matrices")) == 4


def test_evaluating_missing_model_fails_before_writing_output(
    spark, small_data, tmp_path
):
    with pytest.raises(FileNotFoundError, match="models/random_forest"):
        saved_models.evaluate_models(
            spark, small_data, f"{tmp_path}/models", f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_training_without_labelled_rows_raises(spark, empty_data):
    with pytest.raises(ValueError, match="no labelled rows"):
        training.random_forest_predictions(spark, empty_data)


def test_feature_importances_sum_to_one_and_rank_amount_features_first(
    spark, medium_data
):
    ranking = training.forest_feature_importance(spark, medium_data).toPandas()
    assert list(ranking.place) == list(range(1, len(ranking) + 1))
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.importance.is_monotonic_decreasing
    assert set(ranking.feature[:2]) == {"amt", "unusual_amount"}
    assert set(ranking.feature[ranking.model_input]) == set(INPUTS)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_logistic_regression_converges_to_optimum(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    fitted = dict(
        training.logistic_regression_fit(spark, data_dir, str(tmp_path)).collect()
    )
    intercept, weights = logistic_optimum(
        *to_features_and_labels(load_examples(data_dir)), penalty=0.001
    )
    assert fitted == pytest.approx(
        {"intercept": intercept, **dict(zip(INPUTS, weights))}, rel=1e-4
    )
    assert read_output_rows(tmp_path / "convergence")[0]["converged"]


def test_constant_features_get_zero_weight_and_single_class_yields_no_model(
    spark, tmp_path
):
    rows = [
        {"id": n, "amt": 0.1, "merchant": f"m{n}", "is_fraud": int(n < 3)}
        for n in range(12)
    ]
    data_dir = write_tables(tmp_path, card_transactions=rows)
    fitted = dict(training.logistic_regression_fit(spark, data_dir).collect())
    assert fitted == pytest.approx(
        {"intercept": np.log(3 / 9), **dict.fromkeys(INPUTS, 0)}
    )

    write_tables(tmp_path, card_transactions=rows[3:])
    assert training.logistic_regression_fit(spark, data_dir).isEmpty()
    assert tuning.tune_logistic_regression(spark, data_dir).isEmpty()
    assert tuning.backtest_by_month(spark, data_dir).isEmpty()


def test_penalty_tuning_validates_on_latest_months(spark, medium_data, tmp_path):
    trials = tuning.tune_logistic_regression(
        spark, medium_data, str(tmp_path)
    ).collect()
    examples = load_examples(medium_data)
    is_recent = examples.time >= "2024-05-01"
    train = to_features_and_labels(examples[~is_recent])
    validation = to_features_and_labels(examples[is_recent])
    assert sorted(trial.penalty for trial in trials) == [0.001, 0.01, 0.1, 1]
    for trial in trials:
        intercept, weights = logistic_optimum(*train, trial.penalty)
        losses = [
            mean_log_loss(x @ weights + intercept, y) for x, y in (train, validation)
        ]
        assert trial[1:5] == pytest.approx(
            (len(train[1]), len(validation[1]), *losses), rel=1e-5
        )

    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert best_trial.validation_log_loss == min(
        trial.validation_log_loss for trial in trials
    )
    saved_model = ModelRegistry(spark, f"{tmp_path}/model").newest().model.stages[-1]
    _, weights = logistic_optimum(*to_features_and_labels(examples), best_trial.penalty)
    assert list(saved_model.coefficients) == pytest.approx(weights, rel=1e-4)


def test_cross_validation_selects_highest_mean_auc(spark, medium_data, tmp_path):
    report = tuning.cross_validate_forest(spark, medium_data, str(tmp_path)).toPandas()
    labels = load_examples(medium_data).is_fraud
    by_params = report.groupby(["num_trees", "max_depth"])
    assert len(report) == 12 and (report.auc >= 0.85).all()
    assert {*by_params.fold_rows.sum(), *report.usable_rows} == {len(labels)}
    assert {*by_params.fold_frauds.sum(), *report.usable_frauds} == {labels.sum()}
    best_params = by_params.auc.mean().idxmax()
    assert report.chosen.sum() == by_params.chosen.sum()[best_params] == 3
    saved_model = ModelRegistry(spark, f"{tmp_path}/model").newest().model.stages[-1]
    assert (len(saved_model.treeWeights), saved_model.getMaxDepth()) == best_params


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_backtest_refits_statistics_and_model_on_prior_months(spark, request, data):
    data_dir = request.getfixturevalue(data)
    examples = load_examples(data_dir).dropna(subset="time")
    months = examples.time.dt.to_period("M")
    expected = {}
    for month in months.unique():
        train = examples[months < month]
        if train.is_fraud.nunique() < 2:
            continue
        merchant_counts = examples.merchant.map(train.merchant.value_counts()).fillna(0)
        featurized = examples.assign(
            unusual_amount=examples.amt > train.amt.mean() + 3 * train.amt.std(),
            uncommon_merchant=pd.notna(examples.merchant) & (merchant_counts < 10),
        )
        intercept, weights = logistic_optimum(
            *to_features_and_labels(featurized[months < month]), penalty=0.01
        )
        inputs, labels = to_features_and_labels(featurized[months == month])
        margins = inputs @ weights + intercept
        metrics = mean_log_loss(margins, labels), (1 / (1 + np.exp(-margins))).sum()
        counts = len(train), len(labels), labels.sum()
        expected[month.start_time.date()] = pytest.approx((*counts, *metrics), rel=1e-5)

    actual = tuning.backtest_by_month(spark, data_dir).collect()
    assert {row.month_start: row[1:] for row in actual} == expected
