"""Exact binomial intervals and Fisher's exact test as column expressions.

Spark SQL has no special functions, so they come from Commons Math, which ships with Spark. The
expressions are intended for aggregated rows and remain accurate for counts in the billions.
"""

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.columns import ColumnOrName, as_column

_NEWTON_STEPS = 7


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (arg.cast("double") for arg in args)
    return F.java_method(qualified_name, F.lit(method), *double_args).cast("double")


def _log_beta(a: Column, b: Column) -> Column:
    return _call_special_function("Beta", "logBeta", a, b)


def _log_choose(n_chosen: Column, n_remaining: Column) -> Column:
    return -F.log(n_chosen + n_remaining + 1) - _log_beta(n_chosen + 1, n_remaining + 1)


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-logit))


def log_sigmoid(logit: Column) -> Column:
    """Compute ``log(sigmoid(logit))`` without overflow or precision loss in either tail."""
    return F.least(logit, F.lit(0.0)) - F.log1p(F.exp(-F.abs(logit)))


def normal_cdf(z: ColumnOrName) -> Column:
    """Evaluate the standard normal CDF at ``z``."""
    z = as_column(z)
    return F.when(
        z.isNotNull(), _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2
    )


def _beta_quantile_logit(tail_prob: float, a: Column, b: Column) -> Column:
    """Return the logit of the ``tail_prob`` quantile of Beta(a, b), for ``tail_prob < 0.5``.

    The log CDF is concave on the logit scale, so Newton's method converges from the normal
    approximation without safeguards.
    """

    def newton_step(logit: Column, _iteration: Column) -> Column:
        log_cdf = F.log(
            _call_special_function("Beta", "regularizedBeta", sigmoid(logit), a, b)
        )
        log_density = a * log_sigmoid(logit) + b * log_sigmoid(-logit) - _log_beta(a, b)
        return logit - (log_cdf - math.log(tail_prob)) * F.exp(log_cdf - log_density)

    initial_guess = F.log(a / b) + NormalDist().inv_cdf(tail_prob) * F.sqrt(
        1 / a + 1 / b
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), initial_guess, newton_step
    )


def exact_binomial_interval(
    successes: ColumnOrName, trials: ColumnOrName, level: float = 0.95
) -> tuple[Column, Column]:
    """Return the lower and upper Clopper-Pearson bounds of a proportion (Biometrika 26, 1934).

    Both are null unless ``trials > 0`` and ``0 <= successes <= trials``.
    """
    if not 0 < level < 1:
        raise ValueError(f"The confidence level must lie between 0 and 1, not {level}")
    tail_prob = (1 - level) / 2
    successes = as_column(successes)
    failures = as_column(trials) - successes
    is_valid = (successes >= 0) & (failures >= 0) & (successes + failures > 0)
    lower = sigmoid(_beta_quantile_logit(tail_prob, successes, failures + 1))
    upper = sigmoid(-_beta_quantile_logit(tail_prob, failures, successes + 1))
    return (
        F.when(is_valid, F.when(successes == 0, 0.0).otherwise(lower)),
        F.when(is_valid, F.when(failures == 0, 1.0).otherwise(upper)),
    )


def _hypergeometric_upper_tail(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return P(X >= a) for the contingency table [[a, b], [c, d]] with fixed margins.

    ``a`` must be at least its expected value. The k-th subsequent term is then smaller by a
    factor of at least exp(k(k-1) / 2m), where m = min(b, c). Terms beyond k = 10 sqrt(m) are
    negligible at double precision, so truncating the series does not change the sum.
    """

    def add_term(acc: Column, k: Column) -> Column:
        weight = acc["weight"] * (b - k + 1) / (a + k) * (c - k + 1) / (d + k)
        return F.struct(weight.alias("weight"), (acc["total"] + weight).alias("total"))

    term_indices = F.sequence(F.lit(1), F.ceil(10 * F.sqrt(F.least(b, c))) + 1)
    initial_state = F.struct(F.lit(1.0).alias("weight"), F.lit(1.0).alias("total"))
    relative_tail = F.aggregate(term_indices, initial_state, add_term)["total"]
    log_observed_prob = (
        _log_choose(a, b) + _log_choose(c, d) - _log_choose(a + c, b + d)
    )
    return F.exp(log_observed_prob + F.log(relative_tail))


def fisher_exact_greater(
    group_affected: ColumnOrName,
    group_size: ColumnOrName,
    control_affected: ColumnOrName,
    control_size: ColumnOrName,
) -> Column:
    """Return the one-sided Fisher exact p-value for higher incidence than in the control group."""
    a = as_column(group_affected)
    c = as_column(control_affected)
    b = as_column(group_size) - a
    d = as_column(control_size) - c
    return (
        F.when((a == 0) | (d == 0), 1.0)
        .when(
            a.cast("double") * d >= b.cast("double") * c,
            _hypergeometric_upper_tail(a, b, c, d),
        )
        .when(
            (a + b + c + d).isNotNull(),
            1 - _hypergeometric_upper_tail(b + 1, a - 1, d - 1, c + 1),
        )
    )
