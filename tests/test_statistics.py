"""Tests for exact confidence intervals and hypothesis tests, checked against direct summation."""

import math
from fractions import Fraction
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from studyloom.functions.statistics import (
    exact_binomial_interval,
    fisher_exact_greater,
    normal_cdf,
)
from tests.support import evaluate


def compute_confidence_intervals(spark, counts, level=0.95):
    bounds = F.struct(*exact_binomial_interval("n", "trials", level))
    return evaluate(spark, bounds, "n bigint, trials bigint", counts)


def compute_p_values(spark, contingency_tables):
    schema = "a bigint, size bigint, c bigint, control bigint"
    return evaluate(
        spark,
        fisher_exact_greater("a", "size", "c", "control"),
        schema,
        contingency_tables,
    )


def binomial_cdf(max_successes, trials, p):
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(max_successes + 1)
    )


def hypergeometric_tail(a, n_treated, c, n_control):
    n_combinations = sum(
        math.comb(n_treated, k) * math.comb(n_control, a + c - k)
        for k in range(a, a + c + 1)
    )
    return float(Fraction(n_combinations, math.comb(n_treated + n_control, a + c)))


def test_known_intervals_for_254_subjects(spark):
    expected_bounds = {
        54: (0.163933, 0.268106),
        36: (0.101282, 0.190780),
        17: (0.039469, 0.104999),
        0: (0.0, 0.014418),
        254: (0.985582, 1.0),
    }
    for bounds, expected in zip(
        compute_confidence_intervals(spark, [(n, 254) for n in expected_bounds]),
        expected_bounds.values(),
    ):
        assert tuple(bounds) == pytest.approx(expected, abs=5e-7)


@pytest.mark.parametrize("level", [0.1, 0.95, 0.9999])
def test_tail_probability_at_each_bound_is_half_alpha(spark, level):
    counts = [(n, trials) for trials in (1, 2, 3, 10, 120) for n in range(trials + 1)]
    tail_probability = pytest.approx((1 - level) / 2, rel=1e-9)
    for (n, trials), (lower, upper) in zip(
        counts, compute_confidence_intervals(spark, counts, level)
    ):
        assert (
            lower == 0
            if n == 0
            else binomial_cdf(trials - n, trials, 1 - lower) == tail_probability
        )
        assert (
            upper == 1
            if n == trials
            else binomial_cdf(n, trials, upper) == tail_probability
        )


def test_intervals_stay_accurate_for_billions_of_subjects(spark):
    trials = 3 * 10**9
    zero_events_ci, one_event_ci, one_third_ci = compute_confidence_intervals(
        spark, [(0, trials), (1, trials), (trials // 3, trials)]
    )
    assert zero_events_ci[1] == pytest.approx(
        -math.expm1(math.log(0.025) / trials), rel=1e-6, abs=0
    )
    assert one_event_ci[0] == pytest.approx(
        -math.expm1(math.log(0.975) / trials), rel=1e-6, abs=0
    )
    half_width = NormalDist().inv_cdf(0.975) * math.sqrt(2 / 9 / trials)
    assert tuple(one_third_ci) == pytest.approx(
        (1 / 3 - half_width, 1 / 3 + half_width), abs=1e-9
    )


def test_invalid_counts_return_null_bounds(spark):
    assert (
        compute_confidence_intervals(
            spark, [(3, 2), (0, 0), (-1, 5), (None, 5), (1, None)]
        )
        == [(None, None)] * 5
    )


def test_out_of_range_confidence_level_raises():
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_binomial_interval("n", "trials", level=95)


def test_fisher_matches_exact_hypergeometric_tail(spark):
    small_tables = [
        (a, n_treated, c, n_control)
        for n_treated, n_control in product((1, 4, 9), repeat=2)
        for a, c in product(range(n_treated + 1), range(n_control + 1))
    ]
    large_tables = [
        (900, 4000, 800, 4100),
        (800, 4000, 900, 4100),
        (700, 4000, 30, 4100),
    ]
    expected = [hypergeometric_tail(*table) for table in small_tables + large_tables]
    assert compute_p_values(spark, small_tables + large_tables) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_fisher_matches_normal_approximation_for_large_samples(spark):
    arm_size = 10**9
    n_affected = 2 * 10**8
    excess = 9_000
    sd = math.sqrt(2 * n_affected * 0.8 / 4)
    (p_value,) = compute_p_values(
        spark, [(n_affected + excess, arm_size, n_affected - excess, arm_size)]
    )
    assert p_value == pytest.approx(NormalDist().cdf(-(excess - 0.5) / sd), rel=1e-4)


def test_normal_cdf(spark):
    values = evaluate(spark, normal_cdf("z"), "z double", [-3.0, 0.0, 1.5, None])
    assert values == pytest.approx(
        [NormalDist().cdf(-3), 0.5, NormalDist().cdf(1.5), None]
    )
