"""Approximate aggregations using fixed-size sketches, for exploration before running exact reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.columns import is_finite
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import sort_and_number
from studyloom.plans.events import with_onset_date
from studyloom.plans.populations import filter_teaes_with_subject
from studyloom.sources.scratch import materialise_to_parquet

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14

PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _subject_hash() -> Column:
    """Hash the subject ID for use as sketch input, since sketches ignore empty strings."""
    return F.xxhash64("usubjid")


def build_monthly_subject_sketches(adae: DataFrame) -> DataFrame:
    """Count TEAEs and build an HLL sketch of their subjects per organ class and onset month."""
    return (
        with_onset_date(filter_teaes_with_subject(adae))
        .filter(F.isnotnull("onset_date"))
        .groupBy("aesoc", F.substring("aestdtc", 1, len("yyyy-MM")).alias("month"))
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg(_subject_hash(), SKETCH_BITS).alias("subjects"),
        )
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated subjects per organ class by month, year and ``all``."""
    periods = F.array("month", F.substring("month", 1, len("yyyy")), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("aesoc", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("subjects")).alias("approx_subjects"),
        )
    )


def estimate_cohort_overlap(adae: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes for each pair of organ-class cohorts.

    Events are aggregated to one theta sketch per class. Pairs of class ranks are generated and
    repartitioned before the sketches are joined.
    """
    sketches = (
        adae.dropna(subset=["usubjid", "aesoc"])
        .groupBy(F.upper("aesoc").alias("class"))
        .agg(F.theta_sketch_agg(_subject_hash(), SKETCH_BITS).alias("sketch"))
    )
    ranked = materialise_to_parquet(
        sort_and_number(sketches, ["class"], "rank"), "class-sketches"
    )
    pairs = (
        ranked.select(F.col("rank").alias("rank_b"))
        .filter(F.col("rank_b") > 1)
        .withColumn("rank_a", F.explode(F.sequence(F.lit(1), F.col("rank_b") - 1)))
        .repartition("rank_a", "rank_b")
    )
    for side in "ab":
        side_sketches = ranked.toDF(f"class_{side}", f"sketch_{side}", f"rank_{side}")
        pairs = lookup_join(pairs, side_sketches, [f"rank_{side}"], "inner")
    union_sketch = F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    intersection_sketch = F.theta_intersection("sketch_a", "sketch_b")
    return pairs.select(
        "class_a",
        "class_b",
        F.theta_sketch_estimate(union_sketch).alias("approx_either"),
        F.theta_sketch_estimate(intersection_sketch).alias("approx_both"),
    )


def estimate_vital_percentiles(vs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles per vital sign and visit, each within ``rank_error`` of its true rank."""
    estimates = F.percentile_approx(
        "vsstresn", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        vs.filter(is_finite("vsstresn"))
        .groupBy("vstestcd", "visit")
        .agg(
            F.count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
