"""Maximum likelihood estimation by Newton's method, with one Spark aggregation per iteration.

MLlib has no Cox model, and its logistic regression does not report when no maximum exists, which
happens in small trials as soon as every subject in one arm has an event.
"""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import chain, product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP_TOLERANCE = 1e-9
# An outlier adds about five iterations per order of magnitude. This limit covers any outlier whose
# square does not overflow.
_MAX_ITERATIONS = 1000


class ConvergenceError(ArithmeticError):
    """A maximum exists but cannot be found in double precision."""


class Likelihood(NamedTuple):
    """Per-row contributions to the log-likelihood, its gradient and the information matrix.

    All three may reference the columns that ``at`` defines for given coefficients.
    """

    at: Callable[[Sequence[float]], dict[str, Column]]
    value: Column
    score: Sequence[Column]
    information: Sequence[Sequence[Column]]


class FitResult(NamedTuple):
    coefficients: list[float]
    std_errors: list[float]

    def ratios(self) -> list[float]:
        """Return the coefficients as odds or hazard ratios."""
        return np.exp(self.coefficients).tolist()


def maximise_likelihood(
    df: DataFrame, likelihood: Likelihood, contrasts: Sequence[Sequence[float]]
) -> FitResult | None:
    """Return the estimates and standard errors, or None if there is no unique, finite maximum.

    Existence is checked exactly before fitting, using ``contrasts``: vectors such that the
    likelihood is non-decreasing along a direction if and only if the direction's dot product with
    each is non-negative.
    """
    n_params = len(likelihood.score)
    terms = [likelihood.value, *likelihood.score, *chain(*likelihood.information)]
    agg_exprs = [F.coalesce(F.sum(term), F.lit(0.0)) for term in terms]

    def evaluate(coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = np.array(
            df.withColumns(likelihood.at(coefficients.tolist())).agg(*agg_exprs).first()
        )
        return (
            sums[0],
            sums[1 : n_params + 1],
            sums[n_params + 1 :].reshape(n_params, n_params),
        )

    if has_separation_or_collinearity(contrasts, n_params):
        return None
    # A coefficient has converged once its step is small relative to its own magnitude or to the
    # inverse scale of its predictor.
    inverse_scales = 1 / np.abs(contrasts).max(axis=0)
    coefficients, damping = np.zeros(n_params), 1.0
    log_likelihood, score, information = evaluate(coefficients)
    for _ in range(_MAX_ITERATIONS):
        covariance = _invert_information_matrix(information)
        step = covariance @ score
        if np.all(
            np.abs(step) < _STEP_TOLERANCE * (inverse_scales + np.abs(coefficients))
        ):
            return FitResult(
                (coefficients + step).tolist(), np.sqrt(np.diag(covariance)).tolist()
            )
        candidate = coefficients + damping * step
        evaluation = evaluate(candidate)
        # The tolerance absorbs rounding error in the sums; a larger drop means the step overshot.
        if evaluation[0] >= log_likelihood - 1e-10 * abs(log_likelihood):
            coefficients, damping = candidate, 1.0
            log_likelihood, score, information = evaluation
        else:
            damping /= 2
    raise ConvergenceError(
        f"The estimates have not settled after {_MAX_ITERATIONS} steps"
    )


def has_separation_or_collinearity(
    contrasts: Iterable[Sequence[float]], n_params: int
) -> bool:
    """Return whether some direction has a non-negative dot product with every contrast.

    This detects both separated outcomes and collinear predictors. Coordinates are removed one at a
    time by Fourier-Motzkin elimination in exact rational arithmetic.
    """
    rows = {tuple(map(Fraction, contrast)) for contrast in contrasts}
    remaining_axes = set(range(n_params))
    while remaining_axes:
        axis = min(remaining_axes, key=lambda axis: sum(row[axis] != 0 for row in rows))
        remaining_axes.remove(axis)
        scaled = {tuple(x / abs(row[axis]) for x in row) for row in rows if row[axis]}
        positive, negative = (
            [row for row in scaled if row[axis] == sign] for sign in (1, -1)
        )
        if not (positive and negative):
            return True
        rows = {row for row in rows if not row[axis]}
        rows |= {tuple(map(sum, zip(*pair))) for pair in product(positive, negative)}
    return False


def _invert_information_matrix(information: np.ndarray) -> np.ndarray:
    """Invert after scaling to a unit diagonal, to keep precision when predictor scales differ."""
    scale = np.sqrt(np.diag(information))
    if np.all(np.isfinite(information)) and np.all(scale > 0):
        scale_matrix = np.outer(scale, scale)
        if np.linalg.matrix_rank(information / scale_matrix) == len(scale):
            return np.linalg.inv(information / scale_matrix) / scale_matrix
    raise ConvergenceError(
        "The information matrix cannot be inverted in double precision"
    )
