"""Study report listings and summaries for subjects, exposure, individual events and vital signs."""

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs import subject_level as subject_level_job
from studyloom.jobs.disposition import load_records
from studyloom.plans import (
    demographics,
    disposition,
    events,
    exposure,
    sketches,
    time_to_event,
    timeline,
    vitals,
)
from studyloom.sources.domains import Domains


def demographics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age and sex of intent-to-treat subjects by study and arm, with all marginal totals."""
    return demographics.demographics_summary(Domains(spark, data_dir)["dm"])


def enrolment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative enrolment per study, with exits and subjects still on study."""
    return demographics.enrolment_by_month(Domains(spark, data_dir)["dm"])


def disposition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise subject disposition by study and planned arm."""
    domains = Domains(spark, data_dir)
    # Sequence numbers follow row_id order, so there is no need to assign them first.
    return disposition.summarise_disposition(
        load_records(domains), domains["dm"], "row_id"
    )


def survival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each treated subject's overall survival in days, censored at the last-known-alive date."""
    domains = Domains(spark, data_dir)
    ds = load_records(domains)
    return time_to_event.survival_records(subject_level_job.derive(domains, ds), ds)


def subject_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily timeline of each subject's doses, vital signs, adverse events and disposition."""
    domains = Domains(spark, data_dir)
    return timeline.build_subject_timeline(
        *domains.load("dm", "ex", "vs", "adae"), load_records(domains)
    )


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise days on treatment, interruptions and cumulative dose per subject."""
    return exposure.summarise_exposure(Domains(spark, data_dir)["ex"])


def dose_at_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adverse event with the latest dose started on or before its onset."""
    return exposure.add_dose_at_onset(*Domains(spark, data_dir).load("adae", "ex"))


def event_study_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each adverse event's study day, both with and without a day 0."""
    return events.derive_event_study_days(*Domains(spark, data_dir).load("adae", "dm"))


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent events into episodes per subject and term."""
    return events.build_event_episodes(Domains(spark, data_dir)["adae"])


def teae_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverse events whose treatment-emergent flag is inconsistent with their dates."""
    return events.audit_teae_flags(*Domains(spark, data_dir).load("adae", "dm"))


def reconcile_event_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the arm recorded on each subject's events with the arm in the subject table."""
    return events.reconcile_event_arms(*Domains(spark, data_dir).load("adae", "dm"))


def vitals_change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean change from baseline for each vital sign, by arm and visit."""
    return vitals.vitals_change_from_baseline(
        *Domains(spark, data_dir).load("vs", "dm")
    )


def vitals_before_serious_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vital sign over the four weeks up to each serious adverse event."""
    return vitals.vitals_before_serious_events(
        *Domains(spark, data_dir).load("adae", "vs")
    )


def follow_up_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than six weeks between a subject's vital sign measurements."""
    return vitals.follow_up_gaps(Domains(spark, data_dir)["vs"])


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per vital sign and visit, for box plots and range checks."""
    return sketches.estimate_vital_percentiles(Domains(spark, data_dir)["vs"])
