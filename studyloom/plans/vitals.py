"""Transformations for vital signs, the largest table.

Monitored subjects can heavily skew the data, so readings are pre-aggregated by day or visit
before all of a subject's rows are shuffled to one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.clinical import has_result, is_flagged
from studyloom.functions.columns import is_finite
from studyloom.functions.dates import date_bucket, dtc_to_date
from studyloom.operators.intervals import with_dates
from studyloom.operators.joins import add_subject_columns, bloom_prefilter, lookup_join
from studyloom.operators.skew import SkewedKeys
from studyloom.plans.events import with_onset_date
from studyloom.plans.populations import get_safety_population
from studyloom.session import shuffle_partitions

MEASUREMENT_COLUMNS = ("usubjid", "vstestcd", "visit", "vsdtc", "vsstresn", "vsstresc")
DAY_KEYS = ("usubjid", "vstestcd", "reading_date")

# Functions for merging ``aggregate_daily_readings`` results across days, or across loads of one day.
DAILY_AGGREGATES = {
    "n_readings": F.sum,
    "min_value": F.min,
    "sum_value": F.sum,
    "max_value": F.max,
}

# Changes smaller than this are floating-point noise.
_ZERO_TOLERANCE = 1e-9


def filter_numeric_readings(vs: DataFrame) -> DataFrame:
    """Return rows with a subject, a test, a finite result and a ``reading_date``."""
    readings = with_dates(vs.filter(is_finite("vsstresn")), reading_date="vsdtc")
    return readings.dropna(subset=DAY_KEYS)


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Compute the count, minimum, sum and maximum of the readings per subject, test and day."""
    return readings.groupBy(*DAY_KEYS).agg(
        F.count("*").alias("n_readings"),
        F.min("vsstresn").alias("min_value"),
        F.sum("vsstresn").alias("sum_value"),
        F.max("vsstresn").alias("max_value"),
    )


def sum_to_mean(totals: DataFrame) -> DataFrame:
    """Replace ``sum_value`` with ``mean_value``, preserving column order."""
    means = totals.withColumn("sum_value", F.col("sum_value") / F.col("n_readings"))
    return means.withColumnRenamed("sum_value", "mean_value")


def deduplicate_vitals(vs: DataFrame) -> DataFrame:
    """Deduplicate measurements, adding the copy count and the first and last received times.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for
    little benefit. It is used only for skewed keys with too many duplicates for one task.
    """
    skewed_keys = SkewedKeys(vs, MEASUREMENT_COLUMNS)
    deduplicated = _count_duplicates(
        skewed_keys.in_bounded_tasks(
            vs.filter(~skewed_keys.is_heavy), MEASUREMENT_COLUMNS
        )
    )
    return (
        deduplicated.union(_count_duplicates(vs.filter(skewed_keys.is_heavy)))
        if skewed_keys
        else deduplicated
    )


def _count_duplicates(vs: DataFrame) -> DataFrame:
    return vs.groupBy(*MEASUREMENT_COLUMNS).agg(
        F.count("*").alias("n_copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def add_study_and_load_year(vs: DataFrame, dm: DataFrame) -> DataFrame:
    """Add the subject's ``studyid`` (null if unknown or empty) and the ``load_year``."""
    enriched = add_subject_columns(
        vs, dm, F.nullif("studyid", F.lit("")).alias("studyid")
    )
    return enriched.withColumn("load_year", F.year("received_at"))


def summarise_snapshot(snapshot: DataFrame) -> DataFrame:
    """Summarise a snapshot's contents by study and load year."""
    return snapshot.groupBy("studyid", "load_year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("usubjid").alias("n_subjects"),
        F.count("vsstresn").alias("n_numeric"),
        F.count("vsstresc").alias("n_text"),
        F.max("received_at").alias("last_received"),
    )


def follow_up_gaps(vs: DataFrame, max_days: int = 42) -> DataFrame:
    """Find gaps of more than ``max_days`` between a subject's consecutive measurement dates."""
    measurements = with_dates(vs.filter(has_result()), last_seen="vsdtc")
    contact_dates = measurements.select("usubjid", "last_seen").dropna().distinct()
    subject_window = Window.partitionBy("usubjid").orderBy("last_seen")
    next_seen = F.lead("last_seen").over(subject_window)
    return contact_dates.withColumns(
        {
            "next_seen": next_seen,
            "gap_days": F.datediff(next_seen, "last_seen"),
            "contacts_before": F.row_number().over(subject_window).cast("long"),
        }
    ).filter(F.col("gap_days") > max_days)


def vitals_before_serious_events(
    adae: DataFrame, vs: DataFrame, days: int = 28
) -> DataFrame:
    """Summarise each vital sign from ``days`` days before each serious event through its onset.

    Few subjects have a serious event, so a Bloom filter drops other subjects' readings during the
    scan. A lookback window overlaps at most two date buckets of the same length, which turns the
    range join into an equi-join. Events with the same subject and onset share one summary.
    """
    events = (
        with_onset_date(adae.filter(is_flagged("aeser")))
        .select("row_id", "usubjid", "onset_date")
        .dropna()
    )
    lookback_start = F.date_sub("onset_date", days)
    buckets = F.sequence(
        date_bucket(lookback_start, days + 1), date_bucket("onset_date", days + 1)
    )
    lookback_windows = (
        events.drop("row_id").distinct().withColumn("block", F.explode(buckets))
    )
    summaries = (
        aggregate_daily_readings(
            filter_numeric_readings(bloom_prefilter(vs, events, ["usubjid"]))
        )
        .withColumn("block", date_bucket("reading_date", days + 1))
        .join(lookback_windows, ["usubjid", "block"])
        .filter(F.col("reading_date").between(lookback_start, F.col("onset_date")))
        .groupBy("usubjid", "onset_date", "vstestcd")
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in DAILY_AGGREGATES.items()
            ),
            F.max("reading_date").alias("last_date"),
        )
    )
    event_summaries = lookup_join(events, summaries, ["usubjid", "onset_date"], "inner")
    return sum_to_mean(
        event_summaries.select(
            "row_id", "vstestcd", "usubjid", *DAILY_AGGREGATES, "last_date"
        )
    )


def vitals_change_from_baseline(vs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the mean change from baseline for each vital sign, by arm and visit.

    The baseline is a subject's mean on the last day with readings on or before treatment start.
    Subjects are weighted equally, regardless of their number of readings.

    The join, aggregation and baseline window share one shuffle by subject. Only skewed subjects,
    whose readings are salted across all partitions, need their totals re-aggregated. The partition
    count scales with the number of readings, and each task holds only its subjects' start dates.
    """
    readings = filter_numeric_readings(vs).select(*DAY_KEYS, "visit", "vsstresn")
    start_dates = get_safety_population(subjects).select(
        "usubjid", "actarm", dtc_to_date("rfxstdtc").alias("start")
    )
    skewed_keys = SkewedKeys(vs, ["usubjid"])
    partition_keys = ["usubjid"]
    if skewed_keys:
        readings = skewed_keys.salted(readings)
        start_dates = skewed_keys.with_every_salt(start_dates)
        partition_keys.append("_salt")
    on_treatment = F.col("reading_date") > F.col("start")
    # Aggregate by day up to and including treatment start, and by visit after it.
    totals = (
        skewed_keys.in_bounded_tasks(readings, partition_keys)
        .join(start_dates.dropna().hint("shuffle_hash"), partition_keys)
        .groupBy(
            *partition_keys,
            "vstestcd",
            "actarm",
            F.when(~on_treatment, F.col("reading_date")).alias("untreated_day"),
            F.when(on_treatment, F.col("visit")).alias("visit"),
        )
        # A filter on an aggregate is not pushed below the shuffle, so both branches can reuse it.
        .agg(
            F.sum("vsstresn").alias("total"),
            F.count("*").alias("n_readings"),
            F.bool_or(skewed_keys.is_heavy).alias("is_spread"),
        )
    )
    visit_means = _with_baseline(totals.filter(~F.col("is_spread")), partition_keys)
    if skewed_keys:
        visit_means = visit_means.union(
            _with_baseline(_resalt_by_visit(totals.filter("is_spread")), partition_keys)
        )
    change = F.col("value") - F.col("baseline")
    return (
        visit_means.select(F.inline(F.array("visit_mean")))
        .filter(F.isnotnull("baseline"))
        .groupBy("actarm", "vstestcd", "visit")
        .agg(
            F.count("*").alias("n_subjects"),
            F.avg("baseline").alias("mean_baseline"),
            F.avg("value").alias("mean_value"),
            _snap_to_zero(F.avg(change)).alias("mean_change"),
            _snap_to_zero(F.stddev_samp(change)).alias("sd_change"),
        )
    )


def _resalt_by_visit(totals: DataFrame) -> DataFrame:
    """Merge salted totals and re-salt by visit, replicating pre-treatment days to every salt."""
    n_salts = F.lit(shuffle_partitions(totals.sparkSession))
    visit_salt = F.array(F.pmod(F.hash("visit"), n_salts))
    salts = F.when(F.isnull("untreated_day"), visit_salt).otherwise(
        F.sequence(F.lit(0), n_salts - 1)
    )
    return (
        totals.groupBy("usubjid", "vstestcd", "actarm", "untreated_day", "visit")
        .agg(F.sum("total").alias("total"), F.sum("n_readings").alias("n_readings"))
        .withColumn("_salt", F.explode(salts))
    )


def _with_baseline(totals: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Return each visit's mean ``value`` with the ``baseline`` for its subject and test.

    The output is a single struct, because columns renamed by a union prevent its branches from
    reusing a shuffle.
    """
    subject_test_window = Window.partitionBy(*partition_keys, "vstestcd")
    return (
        totals.withColumn("value", F.col("total") / F.col("n_readings"))
        .withColumn(
            "baseline", F.max_by("value", "untreated_day").over(subject_test_window)
        )
        .filter(F.isnull("untreated_day"))
        .select(
            F.struct("actarm", "vstestcd", "visit", "value", "baseline").alias(
                "visit_mean"
            )
        )
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) < _ZERO_TOLERANCE, 0.0).otherwise(value)
