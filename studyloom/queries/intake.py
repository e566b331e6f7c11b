"""Queries for validating, profiling, exchanging and amending incoming records."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.jobs import event_pool, event_store, intake, vitals_snapshot
from studyloom.plans import amendments, events, quality, spelling, vitals
from studyloom.sources.domains import Domains
from studyloom.sources.scratch import create_scratch_folder

# Exclusive data cut-off for the programme's interim analysis.
INTERIM_CUT = datetime(2024, 1, 1)


def _load_tables_by_name(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    return dict(zip(names, Domains(spark, data_dir).load(*names), strict=True))


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered adverse-event CSV lines into typed columns, quarantining malformed lines."""
    output = create_scratch_folder(spark, "delivered-events")
    return intake.load_delivered_events(Domains(spark, data_dir), output).drop(
        "line_text"
    )


def forms_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw forms through CSV using the source system's column names."""
    return intake.exchange_forms(
        Domains(spark, data_dir), create_scratch_folder(spark, "forms-csv")
    )


def snapshot_vitals_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vital signs snapshot, refresh its first study and summarise the result."""
    domains = Domains(spark, data_dir)
    output = create_scratch_folder(spark, "vitals-snapshot")
    first_study = vitals_snapshot.run(domains, output).agg(F.min("studyid")).first()[0]
    if first_study is not None:
        vitals_snapshot.run(domains, output, study=first_study)
    return vitals.summarise_snapshot(vitals_snapshot.load(output))


def validate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and records quarantined for failing subject or date checks."""
    return intake.validate_domains(
        Domains(spark, data_dir), create_scratch_folder(spark, "validation")
    )


def validate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dropped or incomplete raw disposition forms, with the reasons."""
    findings = intake.validate_forms(
        Domains(spark, data_dir), create_scratch_folder(spark, "findings")
    )
    return findings.select("row_id", "finding", "usubjid")


def deduplicate_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vital sign measurements and count how many times each was received."""
    return intake.deduplicate_vitals(
        Domains(spark, data_dir), create_scratch_folder(spark, "vitals")
    )


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms, doses and adverse events duplicated under a new record ID."""
    return quality.double_entries(
        _load_tables_by_name(spark, data_dir, ["ds_raw", "ex", "adae"])
    )


def merge_event_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored adverse events after merging updates, inserts and deletes."""
    return event_store.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "event-store")
    )


def pool_supplier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the amended adverse events with the second supplier's records, preserving lineage."""
    return event_pool.run(
        Domains(spark, data_dir), create_scratch_folder(spark, "event-pool")
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adverse-event audit trail, with each version's validity period and changes."""
    return event_store.publish_history(
        Domains(spark, data_dir), create_scratch_folder(spark, "history")
    )


def teae_counts_between_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects added and removed per term between the interim cut and the final data."""
    adae, ae_amendments = Domains(spark, data_dir).load("adae", "ae_amendments")
    return amendments.compare_teae_counts_between_cuts(adae, ae_amendments, INTERIM_CUT)


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five input tables: shape, and distinct and missing values per column."""
    domains = Domains(spark, data_dir)
    names = ["dm", "ds_raw", "ex", "vs", "adae"]
    domains.load(*names)
    return quality.profile_domains({name: domains.whole(name) for name in names})


def frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the categorical input columns to reveal inconsistent spellings."""
    return quality.build_frequency_tables(
        _load_tables_by_name(spark, data_dir, quality.CATEGORICAL_COLUMNS)
    )


def date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, partial and unparseable collected dates per study."""
    tables = _load_tables_by_name(spark, data_dir, ["dm", *quality.DATE_COLUMNS])
    dm = tables.pop("dm")
    return quality.profile_date_quality(tables, dm)


def first_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten adverse-event records in source order, with the table's size."""
    return events.preview_events(Domains(spark, data_dir)["adae"])


def term_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical spelling for each cluster of misspelled or differently cased event terms."""
    return spelling.cluster_term_spellings(Domains(spark, data_dir)["adae"])
