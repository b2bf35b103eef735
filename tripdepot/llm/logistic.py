"""Logistic regression by coordinate descent on a bounded sample with binary features."""

from collections.abc import Mapping, Sequence

import numpy as np

_MAX_STEP = 1.0
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    rows_by_feature: Mapping[int, np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty_matrix: Sequence[Mapping[int, float]],
    prior: Mapping[int, float],
    l1_penalty: float,
    l2_penalty: float,
    max_iter: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the non-negative weights and the bias that minimise the regularised log loss.

    ``rows_by_feature`` maps each usable feature to the indices of the rows that have it, and
    ``sample_weights`` holds one weight per row. The penalty is
    ``l1_penalty * sum(w) + (l2_penalty * |w - prior|^2 + w^T Q w) / 2``, where ``penalty_matrix``
    holds the sparse rows of Q, one per model weight.
    """
    weights, bias, logits = np.zeros(len(penalty_matrix)), 0.0, np.zeros(len(labels))

    def newton_step(rows: np.ndarray | slice, gradient: float, hessian: float) -> float:
        probabilities = sigmoid(logits[rows])
        gradient += sample_weights[rows] @ (probabilities - labels[rows])
        hessian += sample_weights[rows] @ (probabilities * (1 - probabilities))
        return max(-_MAX_STEP, min(_MAX_STEP, -gradient / hessian))

    for _ in range(max_iter):
        step = newton_step(slice(None), 0.0, l2_penalty)
        bias += step
        logits += step
        max_update = abs(step)
        for feature, rows in rows_by_feature.items():
            penalty_row = penalty_matrix[feature]
            quadratic_gradient = sum(
                weights[other] * value for other, value in penalty_row.items()
            )
            gradient = (
                l1_penalty
                + l2_penalty * (weights[feature] - prior[feature])
                + quadratic_gradient
            )
            step = max(
                newton_step(rows, gradient, l2_penalty + penalty_row.get(feature, 0)),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
            max_update = max(max_update, abs(step))
        if max_update < _CONVERGENCE_TOLERANCE:
            break
    return weights, bias
