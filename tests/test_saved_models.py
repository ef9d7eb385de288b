"""Tests for training the models that are saved for evaluation."""

from pyspark.ml.classification import GBTClassifier

from tests.fitting import spy_on_fit
from tillwatch.plans import saved_models
from tillwatch.plans.features import feature_matrix


def test_gbt_trains_all_iterations_on_weighted_full_dataset(
    spark, awkward_data, monkeypatch
):
    fit_calls = spy_on_fit(monkeypatch, GBTClassifier)
    assert saved_models.evaluate_saved_models(spark, awkward_data).count() == 8
    ((booster, train_df),) = fit_calls
    assert (booster.getMaxIter(), booster.getMaxDepth()) == (100, 5)
    assert (
        train_df.groupBy().sum("weight").first()[0]
        == feature_matrix(spark, awkward_data).count()
    )
