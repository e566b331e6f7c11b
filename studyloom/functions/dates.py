"""Parsing and imputation of date strings.

A *DTC* is an ISO 8601 date or datetime string that may be partial (``2023-04``) or invalid. Only
``impute_date`` imputes partial dates; the other parsers return null for anything but a valid
calendar date. Results are independent of the session time zone and ANSI mode.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.columns import (
    ColumnOrName,
    as_column,
    assign_category,
    is_non_missing,
)

_DATE_LENGTH = len("yyyy-MM-dd")
_TIME_LENGTH = len("HH:mm:ss")

# Spark's casts are fast but lenient ("2023-04" becomes 1 April), so validate the format first.
_MONTH_DAY_YEAR_PATTERN = r"^(\d\d?-\d\d?)-((?!0000)\d{4})"
_PARTIAL_DATE_PATTERN = r"^(?!0000)\d{4}(-(0[1-9]|1[0-2]))?\z"
_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def has_complete_date(dtc: ColumnOrName) -> Column:
    """Check whether the string is long enough for a complete date, without validating it."""
    return F.length(dtc) >= _DATE_LENGTH


def _has_iso_date_format(dtc: ColumnOrName) -> Column:
    """Check the parts of ``yyyy-MM-dd`` that a cast does not. Three times as fast as a regex."""
    text = as_column(dtc)
    sep1, sep2, day_digit = (
        F.substring(text.cast("binary"), pos, 1) for pos in (5, 8, 10)
    )
    return (
        (sep1 == b"-")
        & (sep2 == b"-")
        & day_digit.between(b"0", b"9")
        & ~text.startswith("0000")
    )


def dtc_to_date(dtc: ColumnOrName) -> Column:
    """Parse the first ten characters of a DTC as a date."""
    return F.when(
        _has_iso_date_format(dtc), F.substring(dtc, 1, _DATE_LENGTH).try_cast("date")
    )


def impute_date(dtc: ColumnOrName, preferred: ColumnOrName) -> Column:
    """Parse like ``dtc_to_date``, but also impute year-only and year-month values.

    Use ``preferred`` if it falls within that period, otherwise the first day of the period.
    """
    text, date = as_column(dtc), as_column(preferred)
    imputed = F.when(date.cast("string").startswith(text), date).otherwise(
        text.try_cast("date")
    )
    return F.when(text.rlike(_PARTIAL_DATE_PATTERN), imputed).otherwise(
        dtc_to_date(dtc)
    )


def date_imputation_flag(dtc: ColumnOrName) -> Column:
    """Return ``D`` if ``impute_date`` imputes the day, ``M`` for month and day, otherwise null."""
    flag = F.when(F.length(dtc) == len("yyyy"), "M").otherwise("D")
    return F.when(as_column(dtc).rlike(_PARTIAL_DATE_PATTERN), flag)


def parse_collected_date(text: ColumnOrName) -> Column:
    """Parse the leading month-day-year date of a form field, such as ``4-7-2023 (by phone)``."""
    reordered = F.regexp_replace(text, rf"(?s){_MONTH_DAY_YEAR_PATTERN}.*", "$2-$1")
    return F.when(
        as_column(text).rlike(_MONTH_DAY_YEAR_PATTERN), reordered.try_cast("date")
    )


def to_iso_date(text: ColumnOrName) -> Column:
    """Return the result of ``parse_collected_date`` as a ``yyyy-MM-dd`` string."""
    return parse_collected_date(text).cast("string")


def _extract_time(dtc: ColumnOrName) -> Column:
    """Extract the time after the one-character separator, without fractional seconds or offset."""
    return F.substring(dtc, _DATE_LENGTH + 2, _TIME_LENGTH)


def impute_datetime(dtc: ColumnOrName) -> Column:
    """Parse a DTC as a timestamp without time zone.

    A completely missing time is imputed as midnight. A partial time such as ``T08:30`` yields null.
    """
    date = F.substring(dtc, 1, _DATE_LENGTH)
    time = _extract_time(dtc)
    has_valid_format = _has_iso_date_format(dtc) & (
        (time == "") | time.rlike(_TIME_PATTERN)
    )
    return F.when(
        has_valid_format, F.concat_ws(" ", date, time).try_cast("timestamp_ntz")
    )


def time_imputation_flag(dtc: ColumnOrName) -> Column:
    """Return ``H`` (hours, minutes and seconds imputed) for a date-only DTC, otherwise null."""
    return F.when(F.length(dtc) == _DATE_LENGTH, "H")


def classify_dtc(dtc: ColumnOrName) -> Column:
    """Classify a DTC by the completeness and validity of its date and time."""
    length = F.length(dtc)
    return assign_category(
        [
            (~is_non_missing(dtc), "missing"),
            (length < _DATE_LENGTH, "short"),
            (dtc_to_date(dtc).isNull(), "unreadable"),
            (length <= _DATE_LENGTH + 1, "date_only"),
            (_extract_time(dtc).rlike(_TIME_PATTERN), "datetime"),
        ],
        default="unusable_time",
    )


def study_day(
    date: ColumnOrName, reference_date: ColumnOrName, skip_zero: bool = False
) -> Column:
    """Return the study day of ``date``, where ``reference_date`` is day 1.

    The day before day 1 is day 0, or day -1 with ``skip_zero``, which is the SDTM convention.
    """
    elapsed = F.datediff(date, reference_date)
    return (
        F.when(elapsed < 0, elapsed).otherwise(elapsed + 1)
        if skip_zero
        else elapsed + 1
    )


def date_bucket(date: ColumnOrName, bucket_days: int) -> Column:
    """Return the date's bucket index, using fixed-width buckets of ``bucket_days`` days.

    As a join key, it turns a date range join into an equi-join and distributes a subject's rows
    across partitions.
    """
    return F.floor(F.unix_date(date) / bucket_days)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
