"""The subject-level job: five standard tables in, the subject-level analysis table out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyloom.concurrency import run_concurrently
from studyloom.jobs.disposition import load_records
from studyloom.jobs.run_log import write_run_log
from studyloom.operators.profiling import profile_dataset
from studyloom.plans.subject_level import build_subject_level
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.stored import CsvTable, StoredTable

INPUTS = ("dm", "ex", "vs", "adae")
# Fallback inputs, read when no disposition table is provided.
FORM_INPUTS = ("ds_raw", "study_ct", "manual_map")
TABLE, CSV, LOG = "adsl", "adsl_csv", "adsl_log"


def derive(domains: Domains, ds: DataFrame | None = None) -> DataFrame:
    """The subject-level table. Without a disposition table, the raw forms are read instead."""
    return build_subject_level(
        *domains.load(*INPUTS), load_records(domains) if ds is None else ds
    )


def publish_table(
    domains: Domains, output: Folder, ds: DataFrame | None = None
) -> DataFrame:
    """Store the subject-level table with its types, and return it as read back."""
    return StoredTable(output / TABLE).replace(derive(domains, ds))


def publish_log(
    adsl: DataFrame,
    output: Folder,
    disposition_inputs: Sequence[str] = FORM_INPUTS,
    outputs: Sequence[str] = (TABLE,),
) -> DataFrame:
    """Log the table's shape, its populations and age groups, and the missing derived dates."""
    return write_run_log(
        output / LOG,
        profile_dataset(adsl, ["ittfl", "agegr9"], ["trtsdtm", "lstavldt"]),
        inputs=(*INPUTS, *disposition_inputs),
        outputs=outputs,
        columns=adsl.columns,
    )


def run(domains: Domains, output: Folder, ds: DataFrame | None = None) -> DataFrame:
    """Publish the subject-level table as Parquet and CSV, with its log."""
    adsl = publish_table(domains, output, ds)
    run_concurrently(
        domains.spark,
        lambda: CsvTable(output / CSV).replace(adsl),
        lambda: publish_log(
            adsl, output, FORM_INPUTS if ds is None else ["ds"], (TABLE, CSV)
        ),
    )
    return adsl
