"""Time-to-event analyses from treatment start to first TEAE and to death."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.conventions import DEATH
from studyloom.functions.dates import dtc_to_date, study_day
from studyloom.plans.populations import get_safety_population, filter_teaes_with_subject


def derive_follow_up_to_first_teae(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return each subject's ``study_day`` of first TEAE or censoring, with a ``had_event`` flag.

    Follow-up runs from the start of treatment through the end of the study. Events outside this
    period are ignored, and subjects without a valid follow-up period are excluded.
    """
    follow_up_periods = subjects.select(
        "usubjid",
        "studyid",
        "actarm",
        dtc_to_date("rfxstdtc").alias("first_day"),
        dtc_to_date("rfendtc").alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))
    onsets = (
        filter_teaes_with_subject(adae)
        .select("usubjid", dtc_to_date("aestdtc").alias("onset"))
        .distinct()
    )
    in_follow_up = F.col("onset").between(F.col("first_day"), F.col("last_day"))
    return (
        follow_up_periods.join(onsets, "usubjid", "left")
        .groupBy(*follow_up_periods.columns)
        .agg(F.min(F.when(in_follow_up, F.col("onset"))).alias("first_onset"))
        .select(
            "usubjid",
            "studyid",
            "actarm",
            study_day(F.coalesce("first_onset", "last_day"), "first_day").alias(
                "study_day"
            ),
            F.isnotnull("first_onset").alias("had_event"),
        )
    )


def time_to_first_teae(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of TEAE-free survival for each arm."""
    daily_counts = (
        derive_follow_up_to_first_teae(adae, get_safety_population(subjects))
        .groupBy("actarm", "study_day")
        .agg(
            F.count_if("had_event").alias("n_events"),
            F.count_if(~F.col("had_event")).alias("n_censored"),
        )
    )
    arm_window = Window.partitionBy("actarm")
    at_risk = F.sum(F.col("n_events") + F.col("n_censored")).over(
        arm_window.orderBy(F.desc("study_day"))
    )
    conditional_survival = 1 - F.col("n_events") / F.col("n_at_risk")
    return daily_counts.select(
        "actarm", "study_day", at_risk.alias("n_at_risk"), "n_events", "n_censored"
    ).withColumn(
        "event_free",
        F.product(conditional_survival).over(arm_window.orderBy("study_day")),
    )


def survival_records(adsl: DataFrame, ds: DataFrame) -> DataFrame:
    """Derive each treated subject's overall survival in days, censored at the last-known-alive date.

    ``seen_after_death`` flags subjects with a record dated after their death, for data queries.
    """
    deaths = (
        ds.filter(F.col("dsdecod") == DEATH)
        .groupBy("usubjid")
        .agg(F.min(dtc_to_date("dsstdtc")).alias("death_date"))
    )
    end_date = F.coalesce("death_date", F.greatest("lstavldt", "trtsdt"))
    seen_after_death = F.coalesce(F.col("lstavldt") > F.col("death_date"), F.lit(False))
    return (
        adsl.filter(F.isnotnull("trtsdt"))
        .join(deaths, "usubjid", "left")
        .select(
            "usubjid",
            "actarm",
            "trtsdt",
            end_date.alias("end_date"),
            F.isnotnull("death_date").alias("died"),
            study_day(end_date, "trtsdt").alias("survival_days"),
            seen_after_death.alias("seen_after_death"),
        )
    )
