"""NumPy reference solvers that compute the linear models' optima from unaggregated rows."""

import numpy as np


def logistic_optimum(features, labels, penalty):
    """Fit a ridge logistic regression with Newton's method and return its intercept and weights."""
    design, to_original_scale = _standardise(features)
    ridge = np.diag([0.0] + [penalty] * features.shape[1])
    weights = np.zeros(len(ridge))

    def objective(w):
        return mean_log_loss(design @ w, labels) + w @ ridge @ w / 2

    for _ in range(50):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (probabilities - labels) / len(labels) + ridge @ weights
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + ridge
        weights = _line_search(objective, weights, np.linalg.solve(hessian, gradient))
    return to_original_scale(weights)


def min_hinge_loss(features, labels):
    """Return the minimum mean hinge loss of any linear classifier, using annealed softplus smoothing."""
    design, _ = _standardise(features)
    signed_design = design * (2 * labels - 1)[:, None]
    weights = np.zeros(design.shape[1])
    for smoothing in np.repeat(0.5 ** np.arange(16), 10):

        def objective(w, smoothing=smoothing):
            return (
                smoothing * np.logaddexp(0, (1 - signed_design @ w) / smoothing).sum()
            )

        sigmoid = np.exp(-np.logaddexp(0, (signed_design @ weights - 1) / smoothing))
        hessian = (
            signed_design.T * sigmoid * (1 - sigmoid)
        ) @ signed_design / smoothing + 1e-9 * np.eye(len(weights))
        weights = _line_search(
            objective, weights, np.linalg.solve(hessian, -signed_design.T @ sigmoid)
        )
    return mean_hinge_loss(design @ weights, labels)


def mean_log_loss(margins, labels):
    return np.logaddexp(0, (1 - 2 * labels) * margins).mean()


def mean_hinge_loss(margins, labels):
    return np.maximum(0, 1 + (1 - 2 * labels) * margins).mean()


def _line_search(objective, start, step):
    return min(
        (start - step * 0.5**halvings for halvings in range(0, 40, 2)), key=objective
    )


def _standardise(features):
    mean = features.mean(axis=0)
    std = features.std(axis=0, ddof=1)
    std[std == 0] = np.inf

    def to_original_scale(weights):
        return weights[0] - weights[1:] @ (mean / std), weights[1:] / std

    return (
        np.column_stack([np.ones(len(features)), (features - mean) / std]),
        to_original_scale,
    )
