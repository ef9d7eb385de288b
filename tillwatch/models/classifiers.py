"""Training and prediction helpers for MLlib classifiers."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import flag, sigmoid
from tillwatch.models import training_sets
from tillwatch.models.boosting import fit_boosted
from tillwatch.models.cells import aggregate_examples
from tillwatch.models.linear import LinearModel
from tillwatch.operators.splitting import DEFAULT_SEED

_LABEL = {"labelCol": "is_fraud"}
_WEIGHTED = {**_LABEL, "weightCol": "weight"}


def random_forest(num_trees: int = 100, max_depth: int = 5) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=DEFAULT_SEED, **_LABEL
    )


def boosted_trees(
    iterations: int = 100, max_depth: int = 5, step: float = 0.1
) -> GBTClassifier:
    return GBTClassifier(
        maxIter=iterations,
        maxDepth=max_depth,
        stepSize=step,
        seed=DEFAULT_SEED,
        **_LABEL,
    )


def linear_svm() -> LinearSVC:
    return LinearSVC(regParam=0.0, **_WEIGHTED)


def logistic_regression(penalty: float = 0.0) -> LogisticRegression:
    return LogisticRegression(regParam=penalty, family="binomial", **_WEIGHTED)


def fit(
    classifier: Estimator, train_df: DataFrame, row_id: str = "id"
) -> PipelineModel:
    """Fit the classifier on equally weighted rows with the four features and a label."""
    if isinstance(classifier, GBTClassifier):
        return fit_boosted(
            training_sets.build_tree_training_set(train_df, row_id=row_id), classifier
        )
    if isinstance(classifier, RandomForestClassifier):
        return training_sets.build_tree_training_set(train_df, row_id=row_id).fit(
            classifier
        )
    return training_sets.build_linear_training_set(aggregate_examples(train_df)).fit(
        classifier
    )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the fraud ``probability`` (``margin`` for an SVM) and ``prediction`` columns.

    The values match ``model.transform``, but linear models skip feature vector assembly.
    """
    classifier = model.stages[-1]
    if isinstance(classifier, LinearSVCModel):
        margin = LinearModel.of(classifier).margin()
        return df.withColumns({"margin": margin, "prediction": flag(margin > 0)})
    if isinstance(classifier, LogisticRegressionModel):
        scored_df = df.withColumn(
            "probability", sigmoid(LinearModel.of(classifier).margin())
        )
    else:
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        scored_df = model.transform(df).select(*df.columns, probability)
    return scored_df.withColumn("prediction", flag(F.col("probability") > 0.5))
