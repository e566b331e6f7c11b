"""Queries for the safety report and other analyses of treatment-emergent adverse events (TEAEs)."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs import safety_report as report_job
from studyloom.jobs.disposition import load_records
from studyloom.plans import (
    co_occurrence,
    comparisons,
    incidence,
    safety_report,
    sketches,
    time_to_event,
)
from studyloom.sources.domains import Domains
from studyloom.sources.scratch import create_scratch_folder
from studyloom.sources.stored import StoredTable


def _load_events_and_subjects(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Domains(spark, data_dir).load("adae", "dm")


def _load_report_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return report_job.load_inputs(Domains(spark, data_dir))


def teae_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report of subjects with TEAEs by organ class, term and planned arm."""
    return report_job.run(
        *_load_report_inputs(spark, data_dir),
        create_scratch_folder(spark, "safety-report")
    )


def teae_summary_all_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report as stored, with one column per arm found in the TEAE records."""
    output = create_scratch_folder(spark, "safety-report")
    incidence_df = report_job.publish_incidence(
        *_load_report_inputs(spark, data_dir), output
    )
    return report_job.publish_all_arms(incidence_df, output)


def report_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published report's cells back into numbers for validation and reuse."""
    incidence_df = teae_incidence_long(spark, data_dir)
    output = create_scratch_folder(spark, "safety-report")
    return safety_report.parse_report_cells(
        report_job.publish_planned_arms(incidence_df, output)
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TEAE records by arm and severity for the report's stacked bar chart."""
    (adae,) = Domains(spark, data_dir).load_with(adae=report_job.EVENT_COLUMNS)
    return report_job.publish_severity(
        adae, create_scratch_folder(spark, "safety-report")
    )


def top_terms_with_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by subject count, with exact CIs, for the report's forest plot."""
    output = create_scratch_folder(spark, "safety-report")
    return report_job.publish_top_terms(*_load_report_inputs(spark, data_dir), output)


def safety_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's run log, with its TEAE record count and denominators."""
    adae, dm = _load_report_inputs(spark, data_dir)
    output = create_scratch_folder(spark, "safety-report")
    top_terms_df = report_job.publish_top_terms(adae, dm, output)
    return report_job.publish_log(
        adae, dm, top_terms_df, output, outputs=[report_job.TOP_TERMS]
    )


def teae_incidence_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's incidence in long format, for each observed arm and overall."""
    return safety_report.teae_incidence(*_load_report_inputs(spark, data_dir))


def teae_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence per arm at the any-event, organ class and term levels."""
    return incidence.teae_hierarchy(*_load_events_and_subjects(spark, data_dir))


def top_terms_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent terms per study and arm."""
    return incidence.get_top_terms_per_study(
        *_load_events_and_subjects(spark, data_dir)
    )


def teae_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute organ class incidence per arm within age, sex, race and country subgroups."""
    return incidence.summarise_teae_by_subgroup(
        *_load_events_and_subjects(spark, data_dir)
    )


def teae_worst_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject once per term, at the worst severity reported."""
    return incidence.summarise_teae_worst_severity(Domains(spark, data_dir)["adae"])


def safety_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise safety outcomes per study and arm.

    Counts subjects with any, serious and severe TEAEs, discontinuations due to adverse events,
    and deaths.
    """
    domains = Domains(spark, data_dir)
    return incidence.build_safety_overview(
        domains["adae"], load_records(domains), domains["dm"]
    )


def exposure_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TEAE rates per 100 subject-years of treatment."""
    return incidence.compute_exposure_adjusted_rates(
        *_load_events_and_subjects(spark, data_dir)
    )


def site_reporting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's share of subjects with a TEAE and flag sites far below the study rate."""
    return incidence.site_reporting_rates(*_load_events_and_subjects(spark, data_dir))


def arm_incidence_with_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence per term and arm with exact 95% confidence intervals."""
    return comparisons.arm_incidence_with_ci(
        *_load_events_and_subjects(spark, data_dir)
    )


def placebo_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term with placebo, using an exact test and false discovery rate control."""
    return comparisons.placebo_comparison(*_load_events_and_subjects(spark, data_dir))


def pooled_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled risk ratio against placebo per arm and term, stratified by study."""
    return comparisons.pooled_risk_ratios(*_load_events_and_subjects(spark, data_dir))


def time_to_first_teae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier curves of time to first TEAE for each arm."""
    return time_to_event.time_to_first_teae(*_load_events_and_subjects(spark, data_dir))


def term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term pairs that co-occur in a subject, and how often they start within a week."""
    return co_occurrence.term_pairs(Domains(spark, data_dir)["adae"])


def terms_starting_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects for each pair of terms with onsets within a week of each other."""
    return co_occurrence.terms_starting_together(Domains(spark, data_dir)["adae"])


def frequent_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of TEAE terms, of any size, across subjects."""
    return co_occurrence.frequent_term_sets(Domains(spark, data_dir)["adae"])


def approx_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subject counts per organ class by month, year and overall from stored sketches."""
    monthly_sketches_df = sketches.build_monthly_subject_sketches(
        Domains(spark, data_dir)["adae"]
    )
    stored_df = StoredTable(create_scratch_folder(spark, "subject-sketches")).replace(
        monthly_sketches_df
    )
    return sketches.roll_up_sketches(stored_df)


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of each pair of organ class cohorts."""
    return sketches.estimate_cohort_overlap(Domains(spark, data_dir)["adae"])
