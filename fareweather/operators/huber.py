"""Robust linear regression with the Huber loss, which penalises large residuals only linearly."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareweather.operators.least_squares import gram_matrix, least_squares

# Convergence tolerance on the root mean square change in the fitted values per step.
_TOLERANCE = 1e-10
_MIN_DAMPING = 1e-6
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class HuberFit:
    """Result of a Huber fit. ``coefficients`` is None if the terms are linearly dependent."""

    coefficients: list[float] | None
    row_count: int


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss, negative gradient, and inlier and outlier Gram matrices at ``coefficients``."""

    coefficients: np.ndarray
    loss: float
    pull: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _evaluate_loss(
    df: DataFrame,
    terms: Sequence[str],
    target: str,
    threshold: float,
    coefficients: np.ndarray,
) -> _LossEvaluation:
    fitted = " + ".join(
        f"{c:.17e} * {term}" for c, term in zip(coefficients, terms, strict=True)
    )
    delta = f"{threshold:.17e}"
    residuals = df.selectExpr(*terms, f"{target} - ({fitted}) AS residual").selectExpr(
        "*",
        f"greatest(least(residual, {delta}), -{delta}) AS pull",
        f"if(abs(residual) <= {delta}, 1D, 0D) AS near",
        f"if(abs(residual) <= {delta}, 0D, {delta} / abs(residual)) AS far",
    )
    loss, *sums = residuals.agg(
        expr("sum(pull * (residual - pull / 2))"),
        expr(f"array({', '.join(f'sum(pull * {term})' for term in terms)})"),
        gram_matrix(terms, "near"),
        gram_matrix(terms, "far"),
    ).first()
    return _LossEvaluation(coefficients, loss, *map(np.array, sums))


def fit_huber(
    df: DataFrame, terms: Sequence[str], target: str, threshold: float
) -> HuberFit:
    """Minimise the total Huber loss with a fixed ``threshold``; cache ``df`` first.

    Runs Newton's method from the least-squares fit, one aggregation per step. The loss is piecewise
    quadratic, so it converges in a few steps. A step that overshoots is retried with more damping;
    full damping is iteratively reweighted least squares (IRLS), which always decreases the loss.
    """
    ols_fit = least_squares(df, [], terms, target).first()
    if ols_fit.coefficients is None:
        return HuberFit(None, ols_fit.row_count)

    best = _evaluate_loss(df, terms, target, threshold, np.array(ols_fit.coefficients))
    damping = _MIN_DAMPING
    for _ in range(_MAX_ITERATIONS):
        step = np.linalg.solve(best.near + damping * best.far, best.pull)
        if step @ (best.near + best.far) @ step <= ols_fit.row_count * _TOLERANCE**2:
            return HuberFit((best.coefficients + step).tolist(), ols_fit.row_count)
        trial = _evaluate_loss(df, terms, target, threshold, best.coefficients + step)
        # Near the minimum, summation error masks changes in the loss, so check the gradient too.
        improved = trial.loss < best.loss or step @ trial.pull > -0.1 * (
            step @ best.pull
        )
        if improved and trial.loss <= best.loss * (1 + 1e-9) or damping == 1:
            best = trial
            damping = max(damping / 10, _MIN_DAMPING)
        else:
            damping = min(damping * 100, 1)
    raise ArithmeticError(f"the Huber fit did not converge in {_MAX_ITERATIONS} passes")
