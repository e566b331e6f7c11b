"""Daily vital sign aggregates, updated incrementally as readings arrive."""

from pyspark.sql import DataFrame

from studyloom.plans.vitals import (
    DAILY_AGGREGATES,
    DAY_KEYS,
    aggregate_daily_readings,
    filter_numeric_readings,
    sum_to_mean,
)
from studyloom.sources.folders import Folder
from studyloom.sources.stored import KeyedTable
from studyloom.streaming.deduplication import deduplicate_stream
from studyloom.streaming.live_table import LiveTable, upsert_stream


def live_daily_vitals(vs: DataFrame, folder: Folder) -> LiveTable:
    """Maintain the count, min, mean and max of deduplicated readings per subject, test and day.

    Each batch writes only partial aggregates of its new readings, which the table merges on read.
    """
    readings_df = deduplicate_stream(
        filter_numeric_readings(vs), [*DAY_KEYS, "vsdtc", "vsstresn"]
    )
    daily_table = KeyedTable(folder, keys=DAY_KEYS, totals=DAILY_AGGREGATES)
    live_table = upsert_stream(
        readings_df,
        daily_table,
        lambda batch_df: aggregate_daily_readings(batch_df.filter("is_new")),
    )
    return live_table.shown_as(sum_to_mean)
