"""Operators on dates and date intervals.

Rows are pre-aggregated to a few per group and day before any window function, so window partition
size is bounded by the number of distinct days, however many rows a group has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.dates import dtc_to_date
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import get_last_records

# With this offset added to its epoch day, every date in the years 1 to 9999 fits in 22 bits.
_EPOCH_DAY_OFFSET = 1 << 20
_DAY_BITS = 22
_UNCOVERED_LEVEL = float("-inf")


def with_dates(df: DataFrame, **dtc_columns: str) -> DataFrame:
    """Add date columns parsed from DTC strings, as in ``with_dates(ex, dose_start="exstdtc")``.

    The optimizer inlines an ordinary expression into every filter that uses it. It does not inline
    generator output, so wrapping the expression in ``explode`` parses each string only once.
    """
    for name, dtc in dtc_columns.items():
        df = df.withColumn(name, F.explode(F.array(dtc_to_date(dtc))))
    return df


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    date_col: str,
    history_date_col: str,
    tie_break_col: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row of its group that is dated on or before it.

    Ties on date are broken by the highest ``tie_break_col``. Null keys and dates never match.
    """
    latest_per_day = get_last_records(
        history.dropna(subset=[*by, history_date_col]),
        [*by, history_date_col],
        [tie_break_col],
    )
    record = F.struct(*(name for name in history.columns if name not in by))
    history_records = latest_per_day.select(
        *by, F.col(history_date_col).alias(date_col), record.alias("_record")
    )
    probe_keys = df.select(*by, date_col).dropna().distinct()

    is_probe = F.col("_record").isNull()
    running_window = (
        Window.partitionBy(*by)
        .orderBy(date_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        history_records.unionByName(probe_keys, allowMissingColumns=True)
        .withColumn("_match", F.last("_record", ignorenulls=True).over(running_window))
        .filter(is_probe)
        .select(*by, date_col, "_match.*")
    )
    return lookup_join(df, matches, [*by, date_col])


def merge_intervals(
    df: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    sequence_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each group's overlapping or adjacent intervals, numbered from 1 in ``sequence_col``.

    ``aggregations`` maps additional columns to aggregate functions that can be reapplied to partial
    results, such as ``F.sum``.
    """
    agg_exprs = [
        agg_fn(column).alias(column)
        for column, agg_fn in {end_col: F.max, **aggregations}.items()
    ]
    ordered_window = Window.partitionBy(*by).orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*by, start_col)
        .agg(*agg_exprs)
        .withColumn("_after_gap", F.datediff(start_col, previous_max_end) > 1)
        .withColumn(
            sequence_col,
            (1 + F.count_if("_after_gap").over(ordered_window)).cast("int"),
        )
        .groupBy(*by, sequence_col)
        .agg(F.min(start_col).alias(start_col), *agg_exprs)
    )


def summarise_interval_coverage(
    df: DataFrame, by: Sequence[str], start_col: str, end_col: str, level_col: str
) -> DataFrame:
    """Summarise the days that each group's intervals cover, counting overlaps once.

    Returns ``first_day``, ``last_day``, ``n_days``, ``n_runs`` (runs of consecutive days) and
    ``level_sum``, the sum of each covered day's maximum ``level_col``. Uses a sweep line over three
    change points per interval, regardless of the interval's length.
    """
    ordered_window = Window.partitionBy(*by).orderBy("_day")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    levels_by_height = (
        F.last(
            F.when(F.col("_lane") == height, F.col("_level")), ignorenulls=True
        ).over(running_window)
        for height in range(_DAY_BITS)
    )
    is_covered = F.col("_highest") > _UNCOVERED_LEVEL
    length = F.col("_until") - F.col("_day")
    segments = (
        _compute_max_level_segments(df, by, start_col, end_col, level_col)
        .withColumns(
            {
                "_highest": F.greatest(*levels_by_height),
                "_until": F.lead("_day").over(ordered_window),
            }
        )
        .filter(length > 0)
        .withColumn("_continues", F.lag(is_covered, default=False).over(ordered_window))
        .filter(is_covered)
    )
    return segments.groupBy(*by).agg(
        F.date_from_unix_date(F.min("_day") - _EPOCH_DAY_OFFSET).alias("first_day"),
        F.date_from_unix_date(F.max("_until") - _EPOCH_DAY_OFFSET - 1).alias(
            "last_day"
        ),
        F.sum(length).alias("n_days"),
        F.count_if(~F.col("_continues")).alias("n_runs"),
        F.sum(length * F.col("_highest")).alias("level_sum"),
    )


def _compute_max_level_segments(
    df: DataFrame, by: Sequence[str], start_col: str, end_col: str, level_col: str
) -> DataFrame:
    """Compute the maximum active ``_level`` per ``_lane``, from each ``_day`` to the next.

    A running maximum cannot retract an interval that has ended, so intervals are bucketed as in an
    interval tree. An interval's height in the tree (``_lane``) is the highest bit in which its
    endpoints differ, and its pivot is the day on which that bit flips. Intervals at the same height
    overlap only if they share a pivot, and then none ends before it or starts after it. A running
    maximum towards the pivot is therefore correct on both sides.
    """
    start_day = F.unix_date(start_col) + _EPOCH_DAY_OFFSET
    end_exclusive = F.unix_date(end_col) + _EPOCH_DAY_OFFSET + 1
    height, day = F.col("_lane"), F.col("_day")

    def shift_by_height(direction: str, value: Column) -> Column:
        return F.call_function(f"shift{direction}", value, height)

    pivot = shift_by_height("left", shift_by_height("right", end_exclusive))
    is_before_pivot = F.getbit(day, height) == 0
    pivot_window = Window.partitionBy(
        *by, height, shift_by_height("right", day)
    ).orderBy(F.when(is_before_pivot, day).otherwise(-day))
    max_before_pivot, max_after_pivot = (
        F.max(level_col).over(
            pivot_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (0, -1)
    )
    active_level = F.when(is_before_pivot, max_before_pivot).otherwise(max_after_pivot)
    return (
        df.withColumn("_lane", F.length(F.bin(start_day.bitwiseXOR(end_exclusive))) - 1)
        .withColumn("_day", F.explode(F.array(start_day, pivot, end_exclusive)))
        .groupBy(*by, height, day)
        .agg(F.max(level_col).alias(level_col))
        .select(
            *by,
            height,
            day,
            F.coalesce(active_level, F.lit(_UNCOVERED_LEVEL)).alias("_level"),
        )
    )
