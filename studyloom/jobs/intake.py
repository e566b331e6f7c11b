"""Ingestion jobs: validate, clean, import and export records ahead of downstream derivations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.concurrency import run_concurrently
from studyloom.jobs.disposition import load_dictionary
from studyloom.plans import quality, vitals
from studyloom.plans.disposition import find_form_issues
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import source_name, standard_name
from studyloom.sources.stored import CsvTable, StoredTable


def _publish_by_outcome(validated_df: DataFrame, folder: Folder) -> DataFrame:
    """Write rows in one pass, partitioned into ``outcome=passed`` and ``outcome=quarantined``."""
    outcome = F.when(F.col("status") == "ok", "passed").otherwise("quarantined")
    table = StoredTable(folder, partition_by=["outcome"])
    return table.replace(validated_df.withColumn("outcome", outcome)).drop("outcome")


def validate_domains(domains: Domains, output: Folder) -> DataFrame:
    """Split exposure, vital signs and events into valid and quarantined rows, and return counts.

    All columns are preserved, including those not in the schema. An input column named ``status``
    or ``outcome`` is prefixed with ``source_`` to avoid a name collision.
    """
    dm = domains["dm"]
    column_renames = {name: f"source_{name}" for name in ("status", "outcome")}
    tables = {
        name: domains.whole(name).withColumnsRenamed(column_renames)
        for name in quality.DATE_COLUMNS
    }

    def validate_and_publish(name: str) -> DataFrame:
        validated_df = quality.validate_records(
            tables[name], dm, quality.DATE_COLUMNS[name]
        )
        return _publish_by_outcome(validated_df, output / f"{name}_checked")

    published = run_concurrently(
        domains.spark, *(partial(validate_and_publish, name) for name in tables)
    )
    return quality.summarise_validation(dict(zip(tables, published, strict=True)))


def validate_forms(domains: Domains, output: Folder) -> DataFrame:
    """Publish the validation issues for each raw disposition form, alongside its raw values."""
    issues = find_form_issues(
        domains["ds_raw"], load_dictionary(domains), domains["dm"]
    )
    return StoredTable(output / "form_findings").replace(issues)


def load_delivered_events(domains: Domains, output: Folder) -> DataFrame:
    """Publish delivered adverse event CSV lines as typed records, quarantining malformed lines.

    Only quarantined lines keep their raw text.
    """
    parsed = quality.parse_event_lines(domains["ae_export_lines"])
    raw_text = F.when(F.col("status") != "ok", F.col("line_text"))
    return _publish_by_outcome(
        parsed.withColumn("line_text", raw_text), output / "delivered_events"
    )


def exchange_forms(domains: Domains, output: Folder) -> DataFrame:
    """Export the raw forms as CSV with the source system's column names, and read them back."""
    forms = domains["ds_raw"].drop("received_at")
    exported = CsvTable(output / "forms_csv").replace(
        forms.toDF(*map(source_name, forms.columns))
    )
    return exported.toDF(*map(standard_name, exported.columns))


def deduplicate_vitals(domains: Domains, output: Folder) -> DataFrame:
    """Publish the vital signs with duplicate measurements removed."""
    return StoredTable(output / "vs_deduplicated").replace(
        vitals.deduplicate_vitals(domains["vs"])
    )
