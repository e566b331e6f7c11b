"""Empirical Bayes screening of TEAE terms for an excess over placebo.

Testing thousands of rare terms separately mostly yields false positives. This hierarchical model
centres each term's log odds ratio on that of its organ class, and each class's on zero. Terms with
little data are shrunk towards their class, while well-supported terms keep their estimates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import PLACEBO_ARM
from studyloom.functions.statistics import normal_cdf
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import add_sequence_number
from studyloom.plans.comparisons import build_contingency_tables
from studyloom.plans.populations import get_safety_population
from studyloom.sources.scratch import checkpoint_dataframe, materialise_to_parquet

# The prior variance of a class's log odds ratio: few classes are affected more than sevenfold.
_CLASS_VARIANCE = 1.0
# Floor on the within-class variance, so terms are never fully pooled even if the data show no
# heterogeneity.
_MIN_TERM_VARIANCE = 0.01


def shrunken_safety_signals(
    adae: DataFrame, subjects: DataFrame, control_arm: str = PLACEBO_ARM
) -> DataFrame:
    """Estimate raw and shrunken odds ratios against placebo per arm, organ class and term.

    ``prob_excess`` is the posterior probability that the ratio is above 1, and ``signal_rank``
    orders each arm's terms by it.
    """
    terms = checkpoint_dataframe(_compute_peto_scores(adae, subjects, control_arm))
    score = F.col("score")
    information = F.col("information")
    term_variance = F.col("term_variance")
    terms = lookup_join(
        terms,
        materialise_to_parquet(_estimate_term_variance(terms), "term-variances"),
        ["actarm"],
    )
    terms = terms.withColumn("shrinkage", 1 / (1 + term_variance * information))
    shrinkage = F.col("shrinkage")

    class_precision = 1 / _CLASS_VARIANCE + F.sum(shrinkage * information)
    class_effects = terms.groupBy("actarm", "aesoc").agg(
        (F.sum(shrinkage * score) / class_precision).alias("class_effect"),
        (1 / class_precision).alias("class_uncertainty"),
    )

    posterior_mean = shrinkage * (F.col("class_effect") + term_variance * score)
    posterior_variance = shrinkage * term_variance + shrinkage**2 * F.col(
        "class_uncertainty"
    )
    class_effects = materialise_to_parquet(class_effects, "class-effects")
    signals = lookup_join(
        terms, class_effects, ["actarm", "aesoc"], null_matches=True
    ).select(
        "actarm",
        "aesoc",
        "aeterm",
        "n_arm",
        "n_placebo",
        F.exp(F.try_divide(score, information)).alias("raw_odds_ratio"),
        F.exp("class_effect").alias("class_odds_ratio"),
        F.exp(posterior_mean).alias("shrunken_odds_ratio"),
        # Round so that floating-point summation order cannot break ties between equivalent terms.
        F.round(posterior_mean / F.sqrt(posterior_variance), 9).alias("z"),
    )
    order = [F.desc("z"), F.asc_nulls_last("aesoc"), "aeterm"]
    scored = checkpoint_dataframe(signals.withColumn("prob_excess", normal_cdf("z")))
    return add_sequence_number(scored, ["actarm"], order, "signal_rank").drop("z")


def _compute_peto_scores(
    adae: DataFrame, subjects: DataFrame, control_arm: str
) -> DataFrame:
    """Sum Peto's observed minus expected count (``score``) and its variance over studies."""
    tables = build_contingency_tables(
        adae,
        get_safety_population(subjects),
        ["aesoc", "aeterm"],
        ["studyid"],
        control_arm,
    )
    n_affected = F.col("n_arm") + F.col("n_placebo")
    n_total = F.col("denom_arm") + F.col("denom_placebo")
    arm_share = F.col("denom_arm") / n_total
    return tables.groupBy("actarm", "aesoc", "aeterm").agg(
        F.sum("n_arm").alias("n_arm"),
        F.sum("n_placebo").alias("n_placebo"),
        F.sum(F.col("n_arm") - arm_share * n_affected).alias("score"),
        F.sum(
            arm_share
            * (1 - arm_share)
            * n_affected
            * (n_total - n_affected)
            / (n_total - 1)
        ).alias("information"),
    )


def _estimate_term_variance(terms: DataFrame) -> DataFrame:
    """Return each arm's DerSimonian-Laird estimate of the between-term variance within classes."""
    score = F.col("score")
    information = F.col("information")
    class_heterogeneity = terms.groupBy("actarm", "aesoc").agg(
        (
            F.sum(F.try_divide(score**2, information))
            - F.try_divide(F.sum(score) ** 2, F.sum(information))
            - (F.count_if(information > 0) - 1)
        ).alias("excess_scatter"),
        (
            F.sum(information) - F.try_divide(F.sum(information**2), F.sum(information))
        ).alias("weight"),
    )
    has_multiple_terms = F.sum("weight") > 1e-9
    estimate = F.when(has_multiple_terms, F.sum("excess_scatter") / F.sum("weight"))
    return class_heterogeneity.groupBy("actarm").agg(
        F.greatest(estimate, F.lit(_MIN_TERM_VARIANCE)).alias("term_variance")
    )
