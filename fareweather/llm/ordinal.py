"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

P(grade > k) = logistic(weights . features - thresholds[k]). The weights are shared across grades,
and the thresholds are strictly increasing. The caller must bound the size of the training sample.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 5_000


@dataclass(frozen=True)
class Features:
    """A sparse binary matrix in coordinate format, with a 1 at each ``(rows[i], columns[i])``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, column_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, column_weights[self.columns], self.shape[0])

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], self.shape[1])


def _loss(
    params: np.ndarray, features: Features, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient at ``params`` (weights, thresholds)."""
    weights, thresholds = np.split(params, [features.shape[1]])
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    if np.any(np.diff(cutpoints) <= 0):
        return np.inf, np.zeros_like(params)
    score = features.row_sums(weights)
    # P(grade) = logistic(upper) * logistic(-lower) * (1 - exp(lower - upper)).
    upper_loss = np.logaddexp(0, score - cutpoints[labels + 1])
    lower_loss = np.logaddexp(0, cutpoints[labels] - score)
    gap_factor = -np.expm1(-np.diff(cutpoints))[labels]
    grad_upper = np.expm1(-upper_loss) + 1 - 1 / gap_factor
    grad_lower = -np.expm1(-lower_loss) - 1 + 1 / gap_factor
    grad_thresholds = (
        np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
    )
    gradient = np.concatenate(
        [-features.column_sums(grad_upper + grad_lower), grad_thresholds]
    )
    return float(np.sum(upper_loss + lower_loss - np.log(gap_factor))), gradient


def fit_cumulative_logit(
    features: Features, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    ``labels`` must encode the grades as consecutive integers from 0. The problem is convex and is
    solved by accelerated proximal gradient descent, with steps scaled by inverse feature frequency.
    """
    n_features = features.shape[1]
    cum_probs = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    if not len(cum_probs):
        return np.zeros(n_features), cum_probs
    params = np.concatenate([np.zeros(n_features), np.log(cum_probs / (1 - cum_probs))])
    scale = np.concatenate(
        [features.column_sums(np.ones(len(labels))), [len(labels)] * len(cum_probs)]
    )
    l1_penalty = np.where(np.arange(len(params)) < n_features, penalty, 0)
    best_objective = np.inf
    prev_params = params
    momentum = 0
    step_size = 1 / (scale + 1)
    for _ in range(_MAX_ITERATIONS):
        lookahead = params + momentum / (momentum + 3) * (params - prev_params)
        loss, gradient = _loss(lookahead, features, labels)
        step_size = step_size * 1.2
        while True:
            updated = lookahead - step_size * gradient
            trial = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * l1_penalty, 0
            )
            step = trial - lookahead
            trial_loss = _loss(trial, features, labels)[0]
            if (
                trial_loss
                <= loss
                + np.sum(step * (gradient + step / (2 * step_size)))
                + _TOLERANCE
            ):
                break
            step_size = step_size / 2
        objective = trial_loss + np.sum(l1_penalty * np.abs(trial))
        if objective < best_objective * (1 - _TOLERANCE):
            best_objective = objective
            prev_params = params
            params = trial
            momentum = momentum + 1
        elif momentum:
            momentum = 0
        else:
            break
    return params[:n_features], params[n_features:]
