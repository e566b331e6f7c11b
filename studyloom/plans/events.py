"""Listings of individual adverse events, for medical review and data queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import SEVERITY_LEVELS
from studyloom.functions.clinical import is_flagged
from studyloom.functions.columns import assign_category, level_at, level_rank
from studyloom.functions.dates import dtc_to_date, study_day
from studyloom.operators.counting import row_count_subquery
from studyloom.operators.intervals import merge_intervals, with_dates
from studyloom.operators.joins import add_subject_columns, join_with_suffixes
from studyloom.operators.ordering import top_k
from studyloom.plans.populations import teae_records


def with_onset_date(adae: DataFrame) -> DataFrame:
    """Add ``onset_date``, which is null for a partial or unparseable onset."""
    return with_dates(adae, onset_date="aestdtc")


def preview_events(adae: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` records in source order, with the table's total row count."""
    preview_columns = ["row_id", "usubjid", "aeterm", "aesev", "aesoc"]
    first_rows = top_k(adae.select(*preview_columns), n, ["row_id"], "row_no")
    return first_rows.select(
        "row_no", *preview_columns, row_count_subquery(adae).alias("table_rows")
    )


def derive_event_study_days(adae: DataFrame, dm: DataFrame) -> DataFrame:
    """Derive the study day of each event's onset, both with and without a day 0."""
    reference_column = "reference_date"
    onsets = with_onset_date(adae).select("row_id", "usubjid", "onset_date")
    return add_subject_columns(
        onsets, dm, dtc_to_date("rfstdtc").alias(reference_column)
    ).select(
        *onsets.columns,
        reference_column,
        study_day("onset_date", reference_column).alias("study_day"),
        study_day("onset_date", reference_column, skip_zero=True).alias(
            "study_day_no_zero"
        ),
    )


def audit_teae_flags(adae: DataFrame, dm: DataFrame) -> DataFrame:
    """Return events whose supplied TEAE flag contradicts their onset and treatment start dates."""
    onsets = with_onset_date(adae).select("row_id", "usubjid", "trtemfl", "onset_date")
    events = add_subject_columns(
        onsets,
        dm,
        dtc_to_date("rfxstdtc").alias("trtsdt"),
        F.isnull("rfxstdtc").alias("is_untreated"),
        how="inner",
    )
    has_teae_flag = F.coalesce(is_flagged("trtemfl"), F.lit(False))
    is_pretreatment = F.col("onset_date") < F.col("trtsdt")
    finding = assign_category(
        [
            (has_teae_flag & F.col("is_untreated"), "flagged_untreated"),
            (has_teae_flag & is_pretreatment, "flagged_before_start"),
            (~has_teae_flag & ~is_pretreatment, "unflagged_after_start"),
        ]
    )
    audited = events.select(*onsets.columns, "trtsdt", finding.alias("finding"))
    return audited.filter(F.isnotnull("finding"))


def reconcile_event_arms(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compare the arm on each TEAE (``actarm_x``) with the subject table's arm (``actarm_y``).

    Where they differ, the safety report counts the subject against the wrong denominator.
    """
    event_arms = (
        teae_records(adae).select("usubjid", "actarm", "aesoc", "aeterm").distinct()
    )
    subject_arms = subjects.select("usubjid", "actarm", F.lit(True).alias("is_known"))
    status = assign_category(
        [
            (F.isnull("is_known"), "no_subject"),
            (F.col("actarm_x").eqNullSafe(F.col("actarm_y")), "same"),
        ],
        default="differs",
    )
    joined = join_with_suffixes(event_arms, subject_arms, ["usubjid"])
    return joined.withColumn("status", status).drop("is_known")


def build_event_episodes(adae: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent event intervals into episodes per subject and term.

    An event without a valid end date covers its onset day only.
    """
    keys = ["usubjid", "aeterm"]
    intervals = (
        with_onset_date(adae)
        .dropna(subset=[*keys, "onset_date"])
        .select(
            *keys,
            F.col("onset_date").alias("start_date"),
            F.greatest("onset_date", dtc_to_date("aeendtc")).alias("end_date"),
            F.lit(1).alias("n_records"),
            level_rank("aesev", SEVERITY_LEVELS).alias("worst_severity"),
        )
    )
    aggregations = {"n_records": F.sum, "worst_severity": F.max}
    episodes = merge_intervals(
        intervals, keys, "start_date", "end_date", "episode_no", aggregations
    )
    return episodes.withColumn(
        "worst_severity", level_at("worst_severity", SEVERITY_LEVELS)
    )
