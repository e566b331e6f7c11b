"""Baseline demographics and monthly enrolment summaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.clinical import age_band_code, is_intent_to_treat
from studyloom.functions.columns import recode
from studyloom.functions.dates import dtc_to_date
from studyloom.operators.counting import count_records_by
from studyloom.operators.joins import join_null_safe
from studyloom.operators.ordering import add_running_total
from studyloom.sources.scratch import checkpoint_dataframe

# Aggregation levels of a cube over study and arm, keyed by Spark's grouping ID.
_GROUPING_LEVELS = {0: "study_arm", 1: "study", 2: "arm", 3: "all"}

# Output count column for each standard age band, keyed by band code.
_AGE_BAND_COLUMNS = {1: "n_under_18", 2: "n_18_to_50", 3: "n_over_50"}


def demographics_summary(dm: DataFrame) -> DataFrame:
    """Build the intent-to-treat baseline table by study and planned arm, with marginal totals."""
    subjects = dm.filter(is_intent_to_treat())
    level = recode(F.grouping_id(), _GROUPING_LEVELS).alias("level")
    summary = subjects.cube("studyid", "arm").agg(
        level,
        F.count("*").alias("n_subjects"),
        F.count_if(F.col("sex") == "F").alias("n_female"),
        *(
            F.count_if(age_band_code("age") == code).alias(name)
            for code, name in _AGE_BAND_COLUMNS.items()
        ),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("sd_age"),
    )
    group_keys = ["level", "studyid", "arm"]
    summary = summary.select(*group_keys, *summary.drop(*group_keys).columns)
    return join_null_safe(summary, _compute_median_ages(subjects), group_keys, "left")


def _compute_median_ages(subjects: DataFrame) -> DataFrame:
    """Compute exact medians from cumulative counts, as Spark's median buffers a group in one task."""
    grouping_sets = [["studyid", "arm"], ["studyid"], ["arm"], []]
    grouping_id = 2 * F.grouping("studyid") + F.grouping("arm")
    histogram = checkpoint_dataframe(
        count_records_by(
            subjects.filter(F.isnotnull("age")), ["studyid", "arm", "age"], "n"
        )
        .groupingSets(
            [[*grouping_set, "age"] for grouping_set in grouping_sets],
            "studyid",
            "arm",
            "age",
        )
        .agg(
            recode(grouping_id, _GROUPING_LEVELS).alias("level"), F.sum("n").alias("n")
        )
    )
    group_keys = ["level", "studyid", "arm"]
    midpoints = histogram.groupBy(*group_keys).agg((F.sum("n") / 2).alias("half"))
    cumulative = add_running_total(histogram, group_keys, ["age"], "n", "through")
    # The midpoint falls within one age's cumulative range, or exactly on the boundary between two.
    contains_midpoint = F.col("half").between(
        F.col("through") - F.col("n"), F.col("through")
    )
    return (
        join_null_safe(cumulative, midpoints, group_keys)
        .filter(contains_midpoint)
        .groupBy(*group_keys)
        .agg(F.avg("age").alias("median_age"))
    )


def enrolment_by_month(dm: DataFrame) -> DataFrame:
    """Count entries, exits and subjects on study per study and month, including inactive months."""
    entry_date = dtc_to_date("rfstdtc")
    exit_date = dtc_to_date("rfendtc")
    enrolment_events = dm.select(
        "studyid",
        entry_date.alias("entry"),
        F.when(exit_date >= entry_date, exit_date).alias("exit"),
    ).unpivot("studyid", ["entry", "exit"], "move", "date")
    active_months = (
        enrolment_events.filter(F.isnotnull("date"))
        .groupBy("studyid", F.trunc("date", "month").alias("busy_month"))
        .agg(
            F.count_if(F.col("move") == "entry").alias("n_entered"),
            F.count_if(F.col("move") == "exit").alias("n_left"),
        )
    )

    # Forward-fill the running totals through months with no entries or exits.
    study_window = Window.partitionBy("studyid").orderBy("busy_month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("busy_month").over(study_window), -1), "busy_month"
    )
    months = F.sequence("busy_month", "holds_until", F.expr("INTERVAL 1 MONTH"))
    is_active_month = F.col("month_start") == F.col("busy_month")
    return (
        active_months.withColumns(
            {
                "total_entered": F.sum("n_entered").over(study_window),
                "n_on_study": F.sum(F.col("n_entered") - F.col("n_left")).over(
                    study_window
                ),
                "holds_until": fill_end_month,
            }
        )
        .withColumn("month_start", F.explode(months))
        .select(
            "studyid",
            "month_start",
            F.when(is_active_month, F.col("n_entered")).otherwise(0).alias("n_entered"),
            F.when(is_active_month, F.col("n_left")).otherwise(0).alias("n_left"),
            "total_entered",
            "n_on_study",
        )
    )
