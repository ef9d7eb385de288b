"""Tests that a depth-truncated random forest matches one trained by MLlib to the same depth."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.fitting import make_synthetic_examples, spy_on_fit
from tests.support import pairwise_auc, write_tables
from tillwatch.models import classifiers
from tillwatch.models.forests import predict_to_depth
from tillwatch.models.training_sets import build_tree_training_set
from tillwatch.operators.splitting import assign_fold
from tillwatch.plans import tuning
from tillwatch.plans.features import feature_matrix


@pytest.mark.parametrize("rows", [2, 3_000])
def test_truncated_forest_predictions_match_shallower_forest(spark, rows):
    examples = make_synthetic_examples(spark, rows)
    training_set = build_tree_training_set(examples)
    deep_forest = training_set.fit(classifiers.random_forest(20, 5)).stages[-1]
    for depth in (1, 3):
        baseline_df = classifiers.predict(
            training_set.fit(classifiers.random_forest(20, depth)), examples
        )
        expected = dict(baseline_df.select("id", "probability").collect())
        predictions_df = predict_to_depth(deep_forest, examples, depth).select(
            "id", "probability"
        )
        assert dict(predictions_df.collect()) == pytest.approx(expected, rel=1e-12)


def test_cross_validation_fits_each_forest_size_once_per_fold(
    spark, monkeypatch, tmp_path
):
    rows = make_synthetic_examples(spark, 900).select("id", "amt", "is_fraud").collect()
    data_dir = write_tables(tmp_path, card_transactions=[row.asDict() for row in rows])
    fit_calls = spy_on_fit(monkeypatch, RandomForestClassifier)
    report = tuning.cross_validate_forest(spark, data_dir).collect()
    fit_params = [
        (forest.getNumTrees(), forest.getMaxDepth()) for forest, _ in fit_calls
    ]
    assert len(report) == 12 and sorted(fit_params[:-1]) == 3 * [(20, 5)] + 3 * [
        (100, 5)
    ]

    examples = feature_matrix(spark, data_dir)
    is_held_out = assign_fold("id", 3) == 1
    baseline_model = classifiers.fit(
        classifiers.random_forest(100, 3), examples.where(~is_held_out)
    )
    scored = classifiers.predict(baseline_model, examples.where(is_held_out)).toPandas()
    (auc,) = [row.auc for row in report if row[:3] == (100, 3, 1)]
    assert auc == pytest.approx(
        pairwise_auc(scored.is_fraud, scored.probability), rel=1e-12
    )
