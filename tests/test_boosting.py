"""Tests that boosting on aggregated, weighted rows matches MLlib without rescanning the raw rows."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from tests.fitting import make_synthetic_examples, spy_on_fit
from tillwatch.models import classifiers
from tillwatch.models.training_sets import build_tree_training_set


def predict_probabilities(model, df):
    return (
        classifiers.predict(model, df)
        .toPandas()
        .sort_values("id")
        .probability.to_numpy()
    )


@pytest.mark.parametrize(
    "rows, amount",
    [
        (30_000, "exp(8 * size)"),
        (2_000, "1e9 + floor(20 * size) / 100"),
        (2_000, "size - 0.5"),
    ],
    ids=["no amount twice", "large close amounts", "refunds"],
)
def test_boosting_trains_on_aggregated_rows_and_matches_unaggregated_fit(
    spark, monkeypatch, rows, amount
):
    examples = make_synthetic_examples(spark, rows, amount)
    train_df = examples.where("id % 5 != 0")
    expected = predict_probabilities(
        build_tree_training_set(train_df).fit(classifiers.boosted_trees(4, 3)), examples
    )
    fit_calls = spy_on_fit(monkeypatch, GBTClassifier)
    model = classifiers.fit(classifiers.boosted_trees(4, 3), train_df)
    ((_, aggregated_df),) = fit_calls
    # MLlib's 32 thresholds split the amount into 33 bins, each with three flags and two labels.
    assert aggregated_df.count() <= 33 * 2**4 + 32
    assert aggregated_df.groupBy().sum("weight").first()[0] == train_df.count()
    np.testing.assert_allclose(
        predict_probabilities(model, examples), expected, rtol=1e-9
    )


@pytest.mark.parametrize("rows, share", [(1, 1.0), (2, 1.0), (500, 0.5)])
def test_tiny_and_subsampled_fits_match_unaggregated_fit(spark, rows, share):
    examples = make_synthetic_examples(spark, rows)
    booster = classifiers.boosted_trees(2, 2).setSubsamplingRate(share)
    expected = predict_probabilities(
        build_tree_training_set(examples).fit(booster), examples
    )
    assert predict_probabilities(
        classifiers.fit(booster, examples), examples
    ) == pytest.approx(expected)
