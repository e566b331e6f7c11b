"""Statistical comparisons of treatment arms by adverse event term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.conventions import PLACEBO_ARM
from studyloom.functions.statistics import exact_binomial_interval, fisher_exact_greater
from studyloom.operators.counting import count_records_by
from studyloom.operators.joins import expand_grid, lookup_join
from studyloom.plans.populations import get_affected_subjects, get_safety_population
from studyloom.sources.scratch import checkpoint_dataframe, materialise_to_parquet

# P-values are clamped to this minimum so that their logarithms can still be plotted.
MIN_P_VALUE = 1e-300


def arm_incidence_with_ci(
    adae: DataFrame, subjects: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute incidence with exact confidence intervals per term and arm, including zero counts.

    Most terms are rare and have the same counts, so each distinct (n, denom) is computed only once.
    """
    population = get_safety_population(subjects)
    affected = get_affected_subjects(
        adae.filter(F.isnotnull("aeterm")), population, ["aeterm"]
    )
    observed = checkpoint_dataframe(
        count_records_by(affected, ["actarm", "aeterm"], "n")
    )
    arm_sizes = materialise_to_parquet(
        count_records_by(population, ["actarm"], "denom"), "arms"
    )
    grid = expand_grid(observed.select("aeterm").distinct(), arm_sizes)
    counts = checkpoint_dataframe(
        grid.join(observed, ["actarm", "aeterm"], "left").fillna({"n": 0})
    )
    ci_low, ci_high = exact_binomial_interval("n", "denom", confidence_level)
    estimates = {
        "proportion": F.col("n") / F.col("denom"),
        "ci_low": ci_low,
        "ci_high": ci_high,
    }
    ci_lookup = materialise_to_parquet(
        counts.select("n", "denom").distinct().withColumns(estimates), "intervals"
    )
    intervals = lookup_join(counts, ci_lookup, ["n", "denom"])
    return intervals.select("actarm", "aeterm", "n", "denom", *estimates)


def build_contingency_tables(
    adae: DataFrame,
    population: DataFrame,
    event_keys: Sequence[str],
    strata: Sequence[str] = (),
    control_arm: str = PLACEBO_ARM,
) -> DataFrame:
    """Count affected and total subjects for each treatment arm versus the control arm.

    Returns one row per ``actarm``, stratum and event that occurs in either of the two arms, with
    ``n_arm``, ``n_placebo``, ``denom_arm`` and ``denom_placebo``. Strata missing either arm are
    excluded.
    """
    is_control = F.col("actarm") == control_arm
    arm_sizes = materialise_to_parquet(
        count_records_by(population, ["actarm", *strata], "denom_arm"), "arm-sizes"
    )
    control_sizes = arm_sizes.filter(is_control).select(
        *strata, F.col("denom_arm").alias("denom_placebo")
    )
    denominators = expand_grid(arm_sizes.filter(~is_control), control_sizes, strata)

    valid_events = adae.filter(F.isnotnull("aeterm"))
    affected = get_affected_subjects(
        valid_events, population, event_keys, keep=["actarm", *strata]
    )
    counts = checkpoint_dataframe(
        count_records_by(affected, ["actarm", *strata, *event_keys], "n_arm")
    )
    control_counts = counts.filter(is_control).select(
        *strata, *event_keys, F.col("n_arm").alias("n_placebo")
    )
    paired_counts = (
        expand_grid(
            control_counts, arm_sizes.filter(~is_control).drop("denom_arm"), strata
        )
        .unionByName(counts.filter(~is_control), allowMissingColumns=True)
        .groupBy("actarm", *strata, *event_keys)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_arm", "n_placebo")
            )
        )
    )
    join_keys = ["actarm", *strata]
    return lookup_join(
        paired_counts,
        materialise_to_parquet(denominators, "pairs"),
        join_keys,
        "inner",
        null_matches=True,
    )


def placebo_comparison(
    adae: DataFrame, subjects: DataFrame, control_arm: str = PLACEBO_ARM
) -> DataFrame:
    """Screen all terms for higher incidence than placebo.

    Returns the risk difference, Fisher's one-sided p-value and the per-arm Benjamini-Hochberg
    q-value. Most terms are rare and have the same counts, so each distinct 2x2 contingency table is
    tested once, and the q-value window runs over those tables instead of over the terms.
    """
    contingency_tables = checkpoint_dataframe(
        build_contingency_tables(
            adae, get_safety_population(subjects), ["aeterm"], control_arm=control_arm
        )
    )
    count_cols = ["n_arm", "denom_arm", "n_placebo", "denom_placebo"]

    arm_window = Window.partitionBy("actarm")
    n_tests = F.sum("n_terms").over(arm_window)
    rank = F.sum("n_terms").over(arm_window.orderBy("p_value"))
    test_results = (
        count_records_by(contingency_tables, ["actarm", *count_cols], "n_terms")
        .withColumn(
            "p_value", F.greatest(fisher_exact_greater(*count_cols), F.lit(MIN_P_VALUE))
        )
        .withColumn("adjusted", F.col("p_value") * n_tests / rank)
        .withColumn(
            "q_value", F.min("adjusted").over(arm_window.orderBy(F.desc("p_value")))
        )
    )
    risk_difference = F.col("n_arm") / F.col("denom_arm") - F.col("n_placebo") / F.col(
        "denom_placebo"
    )
    return lookup_join(
        contingency_tables,
        materialise_to_parquet(test_results, "exact-tests"),
        ["actarm", *count_cols],
    ).select(
        "actarm",
        "aeterm",
        *count_cols,
        risk_difference.alias("risk_difference"),
        "p_value",
        "q_value"
    )


def pooled_risk_ratios(
    adae: DataFrame,
    subjects: DataFrame,
    control_arm: str = PLACEBO_ARM,
    z: float = 1.96,
) -> DataFrame:
    """Compute Mantel-Haenszel risk ratios against placebo, stratified by study.

    The confidence interval uses the variance of Greenland and Robins (Biometrics 41, 1985).
    """
    population = get_safety_population(subjects).filter(F.isnotnull("studyid"))
    contingency_tables = build_contingency_tables(
        adae, population, ["aeterm"], ["studyid"], control_arm
    )
    a, n1, c, n0 = (
        F.col(name).cast("double")
        for name in ("n_arm", "denom_arm", "n_placebo", "denom_placebo")
    )
    total = n1 + n0
    pooled = contingency_tables.groupBy("actarm", "aeterm").agg(
        F.sum("n_arm").alias("n_arm"),
        F.sum("n_placebo").alias("n_placebo"),
        F.sum(a * n0 / total).alias("arm_risk"),
        F.sum(c * n1 / total).alias("placebo_risk"),
        F.sum((a * n1 * (n0 - c) + c * n0 * (n1 - a)) / total**2).alias("spread"),
    )
    risk_ratio = F.try_divide("arm_risk", "placebo_risk")
    error_factor = F.exp(
        z * F.sqrt(F.try_divide("spread", F.col("arm_risk") * F.col("placebo_risk")))
    )
    return pooled.select(
        "actarm",
        "aeterm",
        "n_arm",
        "n_placebo",
        risk_ratio.alias("risk_ratio"),
        (risk_ratio / error_factor).alias("ci_low"),
        (risk_ratio * error_factor).alias("ci_high"),
    )
