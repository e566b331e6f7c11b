"""Additional TEAE incidence analyses of the safety population, using the subject table's arms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import DEATH, ADVERSE_EVENT_DISCONTINUATION, SEVERITY_LEVELS
from studyloom.functions.clinical import age_band, is_flagged
from studyloom.functions.columns import level_rank
from studyloom.functions.dates import dtc_to_date, study_day
from studyloom.operators.counting import attach_proportion, count_records_by
from studyloom.operators.joins import join_null_safe
from studyloom.operators.ordering import top_k
from studyloom.plans.populations import (
    get_affected_subjects,
    flag_any_teae,
    get_safety_population,
    filter_teaes_with_subject,
)

DAYS_PER_YEAR = 365.25


def teae_hierarchy(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute incidence per arm for any event, each organ class and each term within its class.

    Event counts are additive across levels. Subject counts are not, so each level uses its own
    distinct count.
    """
    population = get_safety_population(subjects)
    grouping_sets = [["actarm"], ["actarm", "aesoc"], ["actarm", "aesoc", "aeterm"]]
    level = (
        F.when(F.grouping("aesoc") == 1, "any")
        .when(F.grouping("aeterm") == 1, "class")
        .otherwise("term")
    )
    counts = (
        get_affected_subjects(adae, population, ["aesoc", "aeterm"])
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            level.alias("level"),
            F.count_distinct("usubjid").alias("n_subjects"),
            F.sum("n_events").alias("n_events"),
        )
        .select("actarm", "level", "aesoc", "aeterm", "n_subjects", "n_events")
    )
    return attach_proportion(counts, population, ["actarm"])


def get_top_terms_per_study(
    adae: DataFrame, subjects: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms by subject count per study and arm, with per-group proportions."""
    population = get_safety_population(subjects)
    group_keys = ["studyid", "actarm"]
    affected_subjects = get_affected_subjects(
        adae, population, ["aeterm"], keep=group_keys
    )
    counts = count_records_by(affected_subjects, [*group_keys, "aeterm"], "n_subjects")
    sort_order = [F.desc("n_subjects"), F.asc_nulls_last("aeterm")]
    top_terms = top_k(counts, k, sort_order, "term_rank", by=group_keys)
    return attach_proportion(
        top_terms.select(*group_keys, "term_rank", "aeterm", "n_subjects"),
        population,
        group_keys,
    )


def summarise_teae_by_subgroup(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute incidence of each organ class per arm within age, sex, race and country subgroups."""
    factors = ["age", "sex", "race", "country"]
    population = get_safety_population(subjects).withColumn("age", age_band("age"))
    affected_subjects = get_affected_subjects(
        adae, population, ["aesoc"], keep=["actarm", *factors]
    )
    group_keys = ["factor", "subgroup", "actarm"]
    counts = count_records_by(
        affected_subjects.unpivot(["actarm", "aesoc"], factors, "factor", "subgroup"),
        [*group_keys, "aesoc"],
        "n_subjects",
    )
    subgroup_population = population.unpivot(["actarm"], factors, "factor", "subgroup")
    return attach_proportion(counts, subgroup_population, group_keys)


def summarise_teae_worst_severity(
    adae: DataFrame, levels: Sequence[str] = SEVERITY_LEVELS
) -> DataFrame:
    """Count subjects by maximum severity per organ class, term and arm recorded on the event."""
    group_keys = ["actarm", "aesoc", "aeterm"]
    max_severity_rank = F.col("worst")
    return (
        filter_teaes_with_subject(adae)
        .groupBy(*group_keys, "usubjid")
        .agg(F.max(level_rank("aesev", levels)).alias("worst"))
        .groupBy(*group_keys)
        .agg(
            *(
                F.count_if(max_severity_rank == rank).alias(f"n_{level.lower()}")
                for rank, level in enumerate(levels, 1)
            ),
            F.count_if(max_severity_rank.isNull()).alias("n_unknown"),
            F.count("*").alias("n_subjects"),
        )
    )


def build_safety_overview(
    adae: DataFrame, ds: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Count subjects with each safety outcome per study and arm.

    The outcomes are any, serious and severe TEAEs, discontinuation for an adverse event, and death.
    """
    event_criteria = {
        "n_any": F.lit(True),
        "n_serious": is_flagged("aeser"),
        "n_severe": F.col("aesev") == SEVERITY_LEVELS[-1],
    }
    exit_criteria = {
        "n_left_for_event": F.col("dsdecod") == ADVERSE_EVENT_DISCONTINUATION,
        "n_died": F.col("dsdecod") == DEATH,
    }

    def aggregate_subject_flags(
        records: DataFrame, criteria: dict[str, Column]
    ) -> DataFrame:
        flags = (
            F.bool_or(criterion).alias(name) for name, criterion in criteria.items()
        )
        return records.groupBy("usubjid").agg(*flags)

    exits = ds.filter(F.col("dsdecod").isin(ADVERSE_EVENT_DISCONTINUATION, DEATH))
    return (
        get_safety_population(subjects)
        .join(
            aggregate_subject_flags(filter_teaes_with_subject(adae), event_criteria),
            "usubjid",
            "left",
        )
        .join(aggregate_subject_flags(exits, exit_criteria), "usubjid", "left")
        .groupBy("studyid", "actarm")
        .agg(
            F.count("*").alias("denom"),
            *(
                F.count_if(name).alias(name)
                for name in (*event_criteria, *exit_criteria)
            ),
        )
    )


def compute_exposure_adjusted_rates(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute TEAEs per 100 subject-years of treatment, to adjust arms for early discontinuation.

    Subjects without a valid treatment period are excluded, together with their events.
    """
    treated_subjects = (
        get_safety_population(subjects)
        .withColumn("days", study_day(dtc_to_date("rfxendtc"), dtc_to_date("rfxstdtc")))
        .filter(F.col("days") >= 1)
    )
    exposure = treated_subjects.groupBy("actarm").agg(
        (F.sum("days") / DAYS_PER_YEAR).alias("subject_years")
    )
    return (
        get_affected_subjects(adae, treated_subjects, ["aesoc", "aeterm"])
        .groupBy("actarm", "aesoc", "aeterm")
        .agg(F.sum("n_events").alias("n_events"), F.count("*").alias("n_subjects"))
        .join(exposure, "actarm")
        .withColumn(
            "events_per_100_years", 100 * F.col("n_events") / F.col("subject_years")
        )
    )


def site_reporting_rates(
    adae: DataFrame, subjects: DataFrame, z_threshold: float = -3.0
) -> DataFrame:
    """Compare each site's TEAE incidence with the study-wide rate to detect under-reporting."""
    site_counts = (
        flag_any_teae(get_safety_population(subjects), adae)
        .groupBy("studyid", "siteid")
        .agg(
            F.count("*").alias("n_subjects"),
            F.count_if("had_teae").alias("n_reporting"),
        )
    )
    study_rates = site_counts.groupBy("studyid").agg(
        (F.sum("n_reporting") / F.sum("n_subjects")).alias("study_rate")
    )
    n_subjects = F.col("n_subjects")
    expected_rate = F.col("study_rate")
    z_score = F.try_divide(
        F.col("n_reporting") / n_subjects - expected_rate,
        F.sqrt(expected_rate * (1 - expected_rate) / n_subjects),
    )
    return (
        join_null_safe(site_counts, study_rates, ["studyid"])
        .withColumn("z_score", z_score)
        .withColumn("is_low", F.coalesce(F.col("z_score") < z_threshold, F.lit(False)))
    )
