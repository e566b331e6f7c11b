"""Queries for the disposition, subject and event tables, their run logs and their lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs import disposition as disposition_job
from studyloom.jobs import event_analysis, reporting_run, subject_refresh
from studyloom.jobs import subject_level as subject_level_job
from studyloom.jobs.disposition import load_dictionary, load_records
from studyloom.plans import disposition, subject_level
from studyloom.sources.domains import Domains
from studyloom.sources.scratch import create_scratch_folder

# Exclusive cut-offs for the programme's three incremental loads.
LOAD_CUT_OFFS = (
    datetime(2023, 7, 1),
    datetime(2024, 7, 1),
    subject_refresh.FINAL_CUT_OFF,
)


def build_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disposition job and return the standard 12-column disposition table."""
    return disposition_job.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "disposition")
    )


def disposition_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disposition table's shape, code distribution, and missing dates and study days."""
    domains = Domains(spark, data_dir)
    output = create_scratch_folder(spark, "disposition")
    records = load_records(domains)
    ds = disposition_job.publish_table(records, domains["dm"], output)
    return disposition_job.publish_log(ds, records, output)


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw form's consecutive record number, source name and patient number."""
    forms = Domains(spark, data_dir)["ds_raw"].select("row_id", "patnum")
    return disposition.add_provenance(forms).drop("patnum")


def map_terminology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code, matching lookup and legacy code for each collected disposition reason."""
    domains = Domains(spark, data_dir)
    return disposition.trace_coding(domains["ds_raw"], load_dictionary(domains))


def legacy_disposition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disposition records that differ under the legacy rule, which coded missing reasons."""
    domains = Domains(spark, data_dir)
    return disposition.legacy_disposition_changes(
        domains["ds_raw"], load_dictionary(domains)
    )


def unmapped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported disposition terms with no standard code, most frequent first."""
    return disposition.unmapped_terms(load_records(Domains(spark, data_dir)))


def build_subject_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26-column subject-level analysis table, as the subject-level job publishes it."""
    return subject_level_job.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "subject-level")
    )


def subject_level_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject-level table's shape, populations, age groups and missing derived dates."""
    output = create_scratch_folder(spark, "subject-level")
    adsl = subject_level_job.publish_table(Domains(spark, data_dir), output)
    return subject_level_job.publish_log(adsl, output)


def build_event_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adverse event with its imputed onset, duration and first-occurrence flags."""
    return event_analysis.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "event-analysis")
    )


def treatment_start_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first dose's exposure record and its offset in days from the stated start."""
    return subject_level.trace_treatment_start(
        *Domains(spark, data_dir).load("ex", "dm")
    )


def last_known_alive_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's last date per source and the source of the last-known-alive date."""
    domains = Domains(spark, data_dir)
    tables = domains.load("dm", "ex", "vs", "adae")
    return subject_level.trace_last_known_alive(*tables, load_records(domains))


def refresh_subject_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge first doses and last-known-alive dates, tracking the last load to change them."""
    output = create_scratch_folder(spark, "subject-refresh")
    return subject_refresh.run(Domains(spark, data_dir), output, LOAD_CUT_OFFS)


def full_reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a reporting run after the subject table, resume it and return its manifest."""
    output = create_scratch_folder(spark, "reporting-run")
    reporting_run.run(Domains(spark, data_dir), output, stop_after=2)
    return reporting_run.run(Domains(spark, data_dir), output)
