"""Queries that build subject cohorts from free-text questions and saved filters."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.conventions import STANDING_COHORTS
from studyloom.jobs import cohorts as cohort_jobs
from studyloom.plans import cohorts, routing
from studyloom.sources.domains import Domains
from studyloom.sources.scratch import create_scratch_folder


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort job and return each question's filter, cohort size and subject preview."""
    return cohort_jobs.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "cohorts")
    )


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each question to a filter by keyword priority, including the filter as JSON."""
    return cohort_jobs.build_question_filters(Domains(spark, data_dir)["questions"])


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword and the fallback produce the expected filter."""
    return routing.audit_routing(Domains(spark, data_dir)["questions"])


def answer_compound_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort sizes for questions with several conditions that must all match one event."""
    return cohorts.answer_compound_questions(
        *Domains(spark, data_dir).load("questions", "adae")
    )


def run_filter_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity and cohort size of each saved JSON filter."""
    return cohort_jobs.run_filter_specs(
        Domains(spark, data_dir), create_scratch_folder(spark, "filters")
    )


def subject_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full subject list for each standing cohort, in first-seen order."""
    adae = Domains(spark, data_dir)["adae"]
    return cohorts.build_cohort_lists(
        cohorts.get_cohort_members(adae, STANDING_COHORTS)
    )


def site_cohort_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject list and a short preview for each site and standing cohort."""
    adae, dm = Domains(spark, data_dir).load("adae", "dm")
    return cohorts.build_site_cohort_lists(adae, dm, STANDING_COHORTS)


def site_cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects per site and standing cohort as numbered rows, which scales to any site size."""
    adae, dm = Domains(spark, data_dir).load("adae", "dm")
    return cohorts.site_cohort_members(adae, dm, STANDING_COHORTS)
