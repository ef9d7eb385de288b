"""L2-regularized (ridge) logistic regression on weighted examples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numbers import log_loss, sum_where
from tillwatch.models.classifiers import logistic_regression
from tillwatch.models.linear import LinearModel
from tillwatch.models.training_sets import TrainingSet

DEFAULT_PENALTY = 0.001
MAX_ITERATIONS = 300
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticFit:
    pipeline: PipelineModel
    linear: LinearModel
    iterations: int
    objective: float

    @property
    def converged(self) -> bool:
        return self.iterations < MAX_ITERATIONS

    def mean_log_loss(self, condition: Column) -> Column:
        """Return an aggregate for the weighted mean log loss of rows matching ``condition``."""
        weight = F.col("weight")
        loss = log_loss(self.linear.margin(), F.col("is_fraud"))
        return F.try_divide(
            sum_where(condition, weight * loss), sum_where(condition, weight)
        )


def fit_logistic(training_set: TrainingSet, penalty: float) -> LogisticFit | None:
    """Fit to convergence. Return ``None`` if either class is absent, since no optimum exists.

    The fit minimizes the mean log loss plus ``penalty / 2`` times the sum of each squared
    coefficient times its feature's sample variance. The intercept is not regularized, and a
    constant feature gets a coefficient of 0.
    """
    weight = F.col("weight").cast("double")
    num_rows, sum_sq_weights, has_both_classes = training_set.vectors.agg(
        F.sum(weight), F.sum(weight * weight), F.min("is_fraud") < F.max("is_fraud")
    ).first()
    if not has_both_classes:
        return None
    # Rescale the penalty: MLlib's weighted variance divides by num_rows - sum_sq_weights / num_rows,
    # whereas the sample variance of the raw rows divides by num_rows - 1.
    estimator = logistic_regression(
        penalty * (num_rows - sum_sq_weights / num_rows) / (num_rows - 1)
    )
    pipeline = training_set.fit(estimator.setMaxIter(MAX_ITERATIONS).setTol(TOLERANCE))
    model = pipeline.stages[-1]
    summary = model.summary
    return LogisticFit(
        pipeline,
        LinearModel.of(model),
        summary.totalIterations,
        summary.objectiveHistory[-1],
    )
