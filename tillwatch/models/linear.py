"""Linear classifiers over the four model features, each stored as one row of coefficients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import MODEL_INPUTS
from tillwatch.sources.tables import collect_model, read_table

MAX_MODELS = 1_000


@dataclass(frozen=True)
class LinearModel:
    name: str
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def of(cls, model: LinearSVCModel | LogisticRegressionModel) -> LinearModel:
        """Extract the coefficients of an MLlib model fitted on the four features."""
        weights = dict(zip(MODEL_INPUTS, model.coefficients.toArray().tolist()))
        return cls(model.uid, model.intercept, weights)

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of features; null if any feature is null."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def load_linear_models(spark: SparkSession, data_dir: str) -> list[LinearModel]:
    rows = collect_model(
        read_table(spark, data_dir, "linear_models"), "models", MAX_MODELS
    )
    return [
        LinearModel(
            row.model_name,
            row.intercept,
            {key: row[f"w_{key}"] for key in MODEL_INPUTS},
        )
        for row in rows
    ]


def score_with_models(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, ``margin`` and ``prediction``."""
    scores = F.array(*(F.struct(F.lit(model.name), model.margin()) for model in models))
    scored_df = df.select(
        "*", F.inline(scores.cast("array<struct<model_name: string, margin: double>>"))
    )
    return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("int"))
