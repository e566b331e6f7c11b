"""The adverse event analysis table (ADAE), with analysis dates and first-occurrence flags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.clinical import is_flagged
from studyloom.functions.dates import (
    date_imputation_flag,
    dtc_to_date,
    impute_date,
    study_day,
)
from studyloom.operators.joins import add_subject_columns
from studyloom.operators.ordering import get_first_records, nulls_last_key
from studyloom.operators.skew import SkewedKeys

COPIED_COLUMNS = (
    "row_id",
    "usubjid",
    "actarm",
    "aesoc",
    "aeterm",
    "aesev",
    "aeser",
    "trtemfl",
)

# Grouping keys for each flag, which marks the first treatment-emergent event in each group.
OCCURRENCE_FLAGS = {
    "aoccfl": ("usubjid",),
    "aoccsfl": ("usubjid", "aesoc"),
    "aoccpfl": ("usubjid", "aesoc", "aeterm"),
}
_ONSET_ORDER = ("astdt", "row_id")


def build_event_analysis(adae: DataFrame, dm: DataFrame) -> DataFrame:
    """Return one row per event with its treatment start, analysis dates and ``OCCURRENCE_FLAGS``.

    A partial onset date is imputed as the treatment start if that falls in the given month or year,
    which conservatively favours treatment emergence, and otherwise as the first day of the period.
    ``astdtf`` is the imputation flag, ``astdy`` the onset day relative to treatment start, and
    ``adurn`` the duration in days, null for an event that ends before it starts.
    """
    skewed_keys = SkewedKeys(adae, ["usubjid"])
    events = add_subject_columns(
        adae.select(*COPIED_COLUMNS, "aestdtc", "aeendtc"),
        dm,
        dtc_to_date("rfxstdtc").alias("trtsdt"),
        heavy=skewed_keys,
    )
    events_with_dates = events.select(
        *COPIED_COLUMNS,
        "trtsdt",
        impute_date("aestdtc", preferred="trtsdt").alias("astdt"),
        date_imputation_flag("aestdtc").alias("astdtf"),
        dtc_to_date("aeendtc").alias("aendt"),
    )
    duration = study_day("aendt", "astdt")
    day_columns = {
        "astdy": study_day("astdt", "trtsdt"),
        "adurn": F.when(duration >= 1, duration),
    }
    return _flag_first_occurrences(
        events_with_dates.withColumns(day_columns), skewed_keys
    )


def _flag_first_occurrences(events: DataFrame, skewed_keys: SkewedKeys) -> DataFrame:
    if skewed_keys.may_be_more:
        return _flag_by_joins(events)
    if not skewed_keys:
        return _flag_by_windows(events)
    flagged_skewed_events = _flag_by_joins(events.filter(skewed_keys.is_heavy))
    return _flag_by_windows(events.filter(~skewed_keys.is_heavy)).unionByName(
        flagged_skewed_events
    )


def _is_first_occurrence_candidate() -> Column:
    return is_flagged("trtemfl") & F.isnotnull("usubjid")


def _flag_by_windows(events: DataFrame) -> DataFrame:
    """Add all occurrence flags in one shuffle, which sends each subject's rows to a single task."""
    first_row_id = F.min_by(
        "row_id", F.when(_is_first_occurrence_candidate(), nulls_last_key(_ONSET_ORDER))
    )
    for flag, group_keys in OCCURRENCE_FLAGS.items():
        is_first = F.col("row_id") == first_row_id.over(Window.partitionBy(*group_keys))
        events = events.withColumn(flag, F.when(is_first, "Y"))
    return events


def _flag_by_joins(events: DataFrame) -> DataFrame:
    """Add occurrence flags to skewed data: aggregate to first records, then join on ``row_id``."""
    candidates = events.filter(_is_first_occurrence_candidate()).select(
        *OCCURRENCE_FLAGS["aoccpfl"], *_ONSET_ORDER
    )
    flagged = events
    # Go from fine to coarse grain: a group's first record is also first in one of its subgroups.
    for flag, group_keys in reversed(OCCURRENCE_FLAGS.items()):
        candidates = get_first_records(candidates, group_keys, _ONSET_ORDER)
        flagged = flagged.join(
            candidates.select("row_id", F.lit("Y").alias(flag)), "row_id", "left"
        )
    return flagged.select(*events.columns, *OCCURRENCE_FLAGS)
