"""Incrementally refresh each subject's first dose and last known alive date.

These are min and max aggregates, so a new load can be merged into the stored values without
rereading earlier records. The result matches a full rebuild, provided that each subject is in
demographics by the time their records arrive.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.dates import timestamp_ntz_lit
from studyloom.jobs.disposition import load_dictionary
from studyloom.operators.ordering import nulls_last_key
from studyloom.plans.disposition import build_disposition_records
from studyloom.plans.subject_level import (
    DOSE_ORDER,
    last_known_alive,
    derive_treatment_start,
)
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.stored import KeyedTable

TABLE = "subject_dates"

# Sentinel cut-off for a final load that includes all remaining records.
FINAL_CUT_OFF = datetime.max

_VALUE_COLUMNS = ("trtsdtm", "trtstmf", "lstavldt")
# The dose's row_id is stored as a tie-breaker against doses from later loads.
_STATE_COLUMNS = (*_VALUE_COLUMNS, "row_id")


class SubjectDatesTable:
    """The stored table of ``trtsdtm``, ``trtstmf`` and ``lstavldt`` per subject."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, keys=["usubjid"])

    def applied_cut_offs(self) -> list[datetime]:
        """Return the cut-offs of all applied loads in chronological order."""
        return [
            datetime.fromisoformat(text)
            for text in self.table.notes().get("cut_offs", [])
        ]

    def apply_load(self, domains: Domains, cut_off: datetime) -> None:
        """Upsert subjects changed by records received between the previous cut-off and this one.

        This is a no-op if ``cut_off`` is at or before the last applied cut-off.
        """
        prior_cut_offs = self.applied_cut_offs()
        if prior_cut_offs and cut_off <= prior_cut_offs[-1]:
            return
        received_at = F.col("received_at")
        load_filter = (
            F.lit(True)
            if cut_off == FINAL_CUT_OFF
            else received_at < timestamp_ntz_lit(cut_off)
        )
        if prior_cut_offs:
            load_filter &= received_at >= timestamp_ntz_lit(prior_cut_offs[-1])

        dm, *feeds = domains.load("dm", "ex", "vs", "adae", "ds_raw")
        ex, vs, adae, forms = (feed.filter(load_filter) for feed in feeds)
        ds = build_disposition_records(forms, load_dictionary(domains))
        incoming_df = (
            dm.select("usubjid")
            .join(derive_treatment_start(ex), "usubjid", "left")
            .join(last_known_alive(vs, adae, ds, ex), "usubjid", "left")
            .select(
                "usubjid",
                *_STATE_COLUMNS,
                F.lit(len(prior_cut_offs) + 1).alias("changed_in_load")
            )
        )
        changes = (
            _get_changed_subjects(self.table.read(), incoming_df)
            if prior_cut_offs
            else incoming_df
        )
        self.table.merge(
            changes, cut_offs=[ts.isoformat() for ts in (*prior_cut_offs, cut_off)]
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("row_id")


def _get_changed_subjects(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the rows to upsert for subjects that are new or whose state changed in this load."""
    old = F.col("old")

    def has_changed(columns: Sequence[str]) -> Column:
        return old.isNull() | (
            F.struct(*columns) != F.struct(*(old[name] for name in columns))
        )

    is_earlier_dose = nulls_last_key(DOSE_ORDER) < nulls_last_key(
        [old[name] for name in DOSE_ORDER]
    )
    first_dose_columns = {
        name: F.when(is_earlier_dose, F.col(name)).otherwise(old[name])
        for name in ("trtsdtm", "trtstmf", "row_id")
    }
    changed_in_load = F.when(has_changed(_VALUE_COLUMNS), F.col("changed_in_load"))
    return (
        incoming_df.join(
            existing_df.select("usubjid", F.struct("*").alias("old")), "usubjid", "left"
        )
        .withColumns(
            {**first_dose_columns, "lstavldt": F.greatest("lstavldt", old["lstavldt"])}
        )
        .withColumn(
            "changed_in_load", changed_in_load.otherwise(old["changed_in_load"])
        )
        .filter(has_changed(_STATE_COLUMNS))
        .drop("old")
    )


def run(domains: Domains, output: Folder, cut_offs: Sequence[datetime]) -> DataFrame:
    """Refresh the subject dates for each cut-off in order, skipping those already covered."""
    subject_dates = SubjectDatesTable(output / TABLE)
    for cut_off in sorted(cut_offs):
        subject_dates.apply_load(domains, cut_off)
    return subject_dates.read()
