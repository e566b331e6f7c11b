"""Disposition job: build the standard disposition table from raw forms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.concurrency import run_concurrently
from studyloom.jobs.run_log import PREVIEW_ROWS, write_run_log
from studyloom.operators.joins import join_null_safe
from studyloom.operators.ordering import top_k
from studyloom.operators.profiling import profile_dataset
from studyloom.operators.terminology import build_dictionary
from studyloom.plans.disposition import (
    build_disposition,
    build_disposition_records,
    unmapped_terms,
)
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.stored import CsvTable, StoredTable

INPUTS = ("ds_raw", "dm", "study_ct", "manual_map")
TABLE = "ds"
CSV = "ds_csv"
UNMAPPED = "ds_unmapped_terms"
LOG = "ds_log"


def load_dictionary(domains: Domains) -> DataFrame:
    """Load the study's codelist and manual map into a single lookup table."""
    return build_dictionary(*domains.load("study_ct", "manual_map"))


def load_records(domains: Domains, null_matches: bool = False) -> DataFrame:
    """Build disposition records from all raw forms, without study day or sequence numbers."""
    forms, *terminology = domains.load("ds_raw", "study_ct", "manual_map")
    return build_disposition_records(
        forms, build_dictionary(*terminology), null_matches=null_matches
    )


def publish_table(
    records: DataFrame, dm: DataFrame, output: Folder, skip_day_zero: bool = False
) -> DataFrame:
    """Write the disposition table with its column types and return the stored result."""
    return StoredTable(output / TABLE).replace(
        build_disposition(records, dm, skip_day_zero)
    )


def publish_log(
    ds: DataFrame, records: DataFrame, output: Folder, outputs: Sequence[str] = (TABLE,)
) -> DataFrame:
    """Log the table's shape, coded terms and missing dates, with a preview in entry order."""
    # The table has no row_id, so join on dsseq. It can be recomputed from the preview rows alone,
    # because the earliest records overall are also the earliest for their subjects.
    earliest_records = (
        records.select("row_id", "usubjid").orderBy("row_id").limit(PREVIEW_ROWS)
    )
    preview_keys = top_k(
        earliest_records, PREVIEW_ROWS, ["row_id"], "dsseq", by=["usubjid"]
    )
    preview_rows = join_null_safe(ds, F.broadcast(preview_keys), ["usubjid", "dsseq"])
    return write_run_log(
        output / LOG,
        profile_dataset(ds, ["dsdecod"], ["dsdtc", "dsstdtc", "dsstdy"]),
        inputs=INPUTS,
        outputs=outputs,
        columns=ds.columns,
        preview=preview_rows.orderBy("row_id").drop("row_id"),
    )


def run(
    domains: Domains,
    output: Folder,
    null_matches: bool = False,
    skip_day_zero: bool = False,
) -> DataFrame:
    """Publish the disposition table as Parquet and CSV, with its run log and unmapped terms."""
    domains.load(*INPUTS)
    records = load_records(domains, null_matches)
    ds = publish_table(records, domains["dm"], output, skip_day_zero)
    run_concurrently(
        domains.spark,
        lambda: CsvTable(output / CSV).replace(ds),
        lambda: StoredTable(output / UNMAPPED).replace(unmapped_terms(ds)),
        lambda: publish_log(ds, records, output, outputs=(TABLE, CSV, UNMAPPED)),
    )
    return ds
