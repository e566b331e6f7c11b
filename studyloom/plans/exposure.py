"""Treatment exposure: dosing periods, per-subject summaries and doses at event onset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.clinical import is_flagged, is_valid_dose
from studyloom.functions.dates import date_bucket
from studyloom.operators.intervals import (
    as_of_join,
    summarise_interval_coverage,
    with_dates,
)
from studyloom.plans.events import with_onset_date

# The dose-event range join uses date buckets a few dosing periods wide. A dose spanning too many
# buckets (e.g. one ending on 9999-12-31) goes to an overflow bucket that every event also joins.
_BLOCK_DAYS = 128
_MAX_BLOCKS = 16
_LONG_DOSE_BLOCK = 2**40


def get_dosing_periods(ex: DataFrame) -> DataFrame:
    """Return valid doses with a subject ID, adding ``dose_start`` and ``dose_end`` as dates."""
    doses = ex.filter(F.isnotnull("usubjid") & is_valid_dose())
    return with_dates(doses, dose_start="exstdtc", dose_end="exendtc")


def _get_closed_periods(ex: DataFrame) -> DataFrame:
    return get_dosing_periods(ex).filter(F.col("dose_start") <= F.col("dose_end"))


def summarise_exposure(ex: DataFrame) -> DataFrame:
    """Compute days on treatment, interruptions and cumulative dose per subject.

    A day covered by several records counts once, at the highest of their doses.
    """
    coverage = summarise_interval_coverage(
        _get_closed_periods(ex), ["usubjid"], "dose_start", "dose_end", "exdose"
    )
    return coverage.select(
        "usubjid",
        F.col("first_day").alias("first_date"),
        F.col("last_day").alias("last_date"),
        F.col("n_days").alias("days_dosed"),
        (F.col("n_runs") - 1).alias("n_interruptions"),
        F.col("level_sum").alias("total_dose"),
        (F.col("level_sum") / F.col("n_days")).alias("mean_daily_dose"),
    )


def add_dose_at_onset(adae: DataFrame, ex: DataFrame) -> DataFrame:
    """As-of join each event to the subject's latest dose starting on or before the onset date."""
    events = with_onset_date(adae).select("row_id", "usubjid", "onset_date")
    doses = get_dosing_periods(ex).select(
        "usubjid",
        F.col("row_id").alias("dose_row_id"),
        "exdose",
        "dose_start",
        "dose_end",
    )
    return as_of_join(
        events, doses, ["usubjid"], "onset_date", "dose_start", "dose_row_id"
    ).select(
        *events.columns,
        "dose_row_id",
        "exdose",
        F.datediff("onset_date", "dose_start").alias("days_since_start"),
        (F.col("dose_end") >= F.col("onset_date")).alias("on_dose"),
    )


def find_serious_events_on_dose(
    adae: DataFrame, ex: DataFrame, n_salts: int = 8
) -> DataFrame:
    """Join each serious event to every dosing period that covers its onset.

    Supports stream-stream joins. The join key is subject, date bucket and salt, which distributes
    a subject's records across tasks even in streaming, where AQE cannot split skewed partitions.
    """
    start_bucket, end_bucket = (
        date_bucket(column, _BLOCK_DAYS) for column in ("dose_start", "dose_end")
    )
    overflow_bucket = F.lit(_LONG_DOSE_BLOCK)
    buckets = F.when(
        end_bucket - start_bucket < _MAX_BLOCKS, F.sequence(start_bucket, end_bucket)
    )
    doses = _get_closed_periods(ex).select(
        "usubjid",
        F.explode(buckets.otherwise(F.array(overflow_bucket))).alias("block"),
        F.pmod(F.hash("row_id"), F.lit(n_salts)).alias("salt"),
        F.col("row_id").alias("dose_row_id"),
        "exdose",
        "dose_start",
        "dose_end",
        F.col("received_at").alias("dose_received"),
    )
    onset_bucket = date_bucket("onset_date", _BLOCK_DAYS)
    events = (
        with_onset_date(adae.filter(is_flagged("aeser")))
        .dropna(subset=["usubjid", "onset_date"])
        .select("row_id", "usubjid", "aeterm", "onset_date", "received_at")
        .withColumn("block", F.explode(F.array(onset_bucket, overflow_bucket)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    return (
        events.join(doses, ["usubjid", "block", "salt"])
        .filter(F.col("onset_date").between(F.col("dose_start"), F.col("dose_end")))
        .select(
            F.col("row_id").alias("event_row_id"),
            "dose_row_id",
            "usubjid",
            "aeterm",
            "onset_date",
            "exdose",
            F.greatest("received_at", "dose_received").alias("known_at"),
        )
    )
