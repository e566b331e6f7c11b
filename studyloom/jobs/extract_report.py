"""Build reports from external extracts, which lack record ids and may have duplicate subjects."""

from pyspark.sql import DataFrame

from studyloom.concurrency import run_concurrently
from studyloom.conventions import STANDING_COHORTS
from studyloom.jobs import safety_report
from studyloom.plans.cohorts import get_cohort_subjects
from studyloom.plans.safety_report import add_formatted_cells
from studyloom.sources.folders import Folder
from studyloom.sources.stored import CsvTable, StoredTable

COHORT_COLUMNS = ("usubjid", "aesev", "aesoc", "aeterm")
COHORT_EXPORT = "cohort_events_csv"
COHORT_SUBJECTS = "cohort_subjects"


def publish_cohorts(events: DataFrame, output: Folder) -> DataFrame:
    """Export events to CSV, then derive and write the predefined cohorts' subjects from it."""
    exported = CsvTable(output / COHORT_EXPORT).replace(events.select(*COHORT_COLUMNS))
    cohort_subjects = get_cohort_subjects(exported, STANDING_COHORTS)
    return StoredTable(output / COHORT_SUBJECTS).replace(cohort_subjects)


def run(
    events: DataFrame,
    subjects: DataFrame,
    output: Folder,
    input_names: safety_report.InputNames = safety_report.InputNames(),
) -> DataFrame:
    """Publish the safety report and predefined cohorts, and return the report in long format.

    Nothing is written if an extract is missing a required column.
    """
    events, subjects = safety_report.validate_inputs(events, subjects, input_names)
    run_concurrently(
        events.sparkSession,
        lambda: safety_report.run(events, subjects, output, input_names),
        lambda: publish_cohorts(events, output),
    )
    return add_formatted_cells(
        StoredTable(output / safety_report.INCIDENCE).read()
    ).drop("pct")
