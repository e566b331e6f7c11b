"""Safety report job: publish the incidence table, the data for both figures and the run log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.concurrency import run_concurrently
from studyloom.conventions import HIGH_DOSE_ARM, LOW_DOSE_ARM, PLACEBO_ARM
from studyloom.jobs.run_log import write_run_log
from studyloom.operators.counting import build_arm_column_names, list_arms
from studyloom.plans import safety_report as plans
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import conform_columns, get_schema_subset
from studyloom.sources.stored import StoredTable

REPORT = "teae_summary"
SEVERITY = "severity_distribution"
TOP_TERMS = "top_terms_with_ci"
INCIDENCE = "teae_incidence_long"
PLANNED_REPORT = "teae_summary_planned"
LOG = "safety_log"

# Required input columns. All others are optional.
EVENT_COLUMNS = ("usubjid", "actarm", "aesoc", "aeterm", "aesev", "trtemfl")
SUBJECT_COLUMNS = ("usubjid", "actarm")

# The programme's planned arms, keyed by their column name in the planned report.
PLANNED_ARMS = {
    "high_dose": HIGH_DOSE_ARM,
    "low_dose": LOW_DOSE_ARM,
    "placebo": PLACEBO_ARM,
}


class InputNames(NamedTuple):
    """Input table names used in the run log and error messages."""

    events: str = "adae"
    subjects: str = "dm"


def validate_inputs(
    events: DataFrame, subjects: DataFrame, input_names: InputNames
) -> tuple[DataFrame, DataFrame]:
    """Select the required columns from both inputs, raising an error if any is missing."""
    return (
        conform_columns(
            events, get_schema_subset("adae", EVENT_COLUMNS), input_names.events
        ),
        conform_columns(
            subjects, get_schema_subset("dm", SUBJECT_COLUMNS), input_names.subjects
        ),
    )


def load_inputs(domains: Domains) -> list[DataFrame]:
    """Load adverse events and demographics, validating only the required columns."""
    return domains.load_with(adae=EVENT_COLUMNS, dm=SUBJECT_COLUMNS)


def publish_incidence(
    adae: DataFrame, subjects: DataFrame, output: Folder
) -> DataFrame:
    """Write the long-format incidence table that both report layouts are built from."""
    return StoredTable(output / INCIDENCE).replace(plans.teae_incidence(adae, subjects))


def publish_all_arms(incidence: DataFrame, output: Folder) -> DataFrame:
    """Write the sorted report with one column per arm present in the TEAEs."""
    reserved_columns = [*plans.REPORT_ROW_KEYS, plans.TOTAL_TITLE, "row_no"]
    arm_columns = build_arm_column_names(
        list_arms(incidence.filter(~F.col("is_total"))), taken=reserved_columns
    )
    report = plans.build_summary_table(incidence, arm_columns)
    return StoredTable(output / REPORT).replace(report, arm_columns=arm_columns)


def publish_planned_arms(incidence: DataFrame, output: Folder) -> DataFrame:
    """Write the sorted report with a fixed schema, regardless of which arms are in the data."""
    report = plans.build_summary_table(incidence, PLANNED_ARMS)
    report = report.withColumnRenamed(plans.TOTAL_TITLE, "total")
    return StoredTable(output / PLANNED_REPORT).replace(report)


def publish_report(adae: DataFrame, subjects: DataFrame, output: Folder) -> DataFrame:
    """Write the incidence table and both report layouts, and return the planned-arms report."""
    incidence = publish_incidence(adae, subjects, output)
    planned_report, _ = run_concurrently(
        adae.sparkSession,
        lambda: publish_planned_arms(incidence, output),
        lambda: publish_all_arms(incidence, output),
    )
    return planned_report


def publish_severity(adae: DataFrame, output: Folder) -> DataFrame:
    """Write the severity distribution for the stacked bar chart."""
    return StoredTable(output / SEVERITY).replace(plans.severity_distribution(adae))


def publish_top_terms(
    adae: DataFrame, subjects: DataFrame, output: Folder
) -> DataFrame:
    """Write the top terms and their confidence intervals for the forest plot."""
    return StoredTable(output / TOP_TERMS).replace(
        plans.top_terms_with_ci(adae, subjects)
    )


def publish_log(
    adae: DataFrame,
    subjects: DataFrame,
    top_terms: DataFrame,
    output: Folder,
    input_names: InputNames = InputNames(),
    outputs: Sequence[str] = (INCIDENCE, REPORT, PLANNED_REPORT, SEVERITY, TOP_TERMS),
) -> DataFrame:
    """Log the report's record counts and denominators, with a preview of the top terms."""
    return write_run_log(
        output / LOG,
        plans.summarise_report_inputs(adae, subjects),
        inputs=input_names,
        outputs=outputs,
        columns=top_terms.columns,
        preview=top_terms.orderBy(F.desc("n"), "level_rank").select(
            "aeterm", "n", "pct"
        ),
    )


def run(
    adae: DataFrame,
    subjects: DataFrame,
    output: Folder,
    input_names: InputNames = InputNames(),
) -> DataFrame:
    """Publish the TEAE report, the data for its two figures and its run log."""
    adae, subjects = validate_inputs(adae, subjects, input_names)

    def publish_top_terms_and_log() -> None:
        top_terms = publish_top_terms(adae, subjects, output)
        publish_log(adae, subjects, top_terms, output, input_names)

    report, *_ = run_concurrently(
        adae.sparkSession,
        lambda: publish_report(adae, subjects, output),
        lambda: publish_severity(adae, output),
        publish_top_terms_and_log,
    )
    return report
