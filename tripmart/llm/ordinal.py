"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

P(grade > k) = sigmoid(score - thresholds[k]), where the score is the weighted sum of the features.
All grades share the weights and differ only in their ordered thresholds.
"""

from typing import NamedTuple

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.3


class SparseMatrix(NamedTuple):
    """An examples-by-features matrix in coordinate (COO) format. Duplicate entries are summed."""

    example: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def scores(self, weights: np.ndarray, n_examples: int) -> np.ndarray:
        return np.bincount(self.example, weights[self.feature] * self.value, n_examples)


def fit(
    matrix: SparseMatrix, grades: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ordered thresholds by penalized maximum likelihood.

    ``grades`` must contain every value from 0 to its maximum, which must be at least 1.
    ``penalties`` holds each weight's ridge penalty.
    """
    example, feature, value = matrix
    n_features = len(penalties)
    # Parameterize the thresholds as the first threshold followed by log gaps to keep them ordered.
    parameters = np.zeros(n_features + grades.max())
    weights = parameters[:n_features]
    gaps = parameters[n_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        scores = matrix.scores(weights, len(grades))
        score_grad, threshold_grad = loss_gradients(scores, grades, _thresholds(gaps))
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(gaps[1:])
        )
        weight_grad = np.bincount(feature, score_grad[example] * value, n_features)
        gradient = np.append(weight_grad + penalties * weights, gap_grad)

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return weights, _thresholds(gaps)


def loss_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[grades], bounds[grades + 1]
    prob_below = _sigmoid(lower - scores)
    prob_above = _sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    bound_grad = np.bincount(grades, prob_below + gap_term, len(bounds))
    bound_grad -= np.bincount(grades + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, bound_grad[1:-1]


def _thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
