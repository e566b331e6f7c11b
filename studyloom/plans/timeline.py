"""Patient profiles: a daily timeline of each subject's records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.dates import dtc_to_date, study_day
from studyloom.operators.counting import count_records_by
from studyloom.operators.intervals import with_dates
from studyloom.operators.joins import union_all

_DAY_KEYS = ("usubjid", "record_date")


def build_subject_timeline(
    dm: DataFrame, ex: DataFrame, vs: DataFrame, adae: DataFrame, ds: DataFrame
) -> DataFrame:
    """Return one row per subject and day with a dose start, vital sign, adverse event or disposition."""

    def select_dated_records(df: DataFrame, dtc: str, *columns: str) -> DataFrame:
        return (
            with_dates(df, record_date=dtc)
            .select(*_DAY_KEYS, *columns)
            .dropna(subset=_DAY_KEYS)
        )

    # Count vital signs separately to keep this large table out of the slower collect_set aggregation.
    vital_counts = count_records_by(
        select_dated_records(vs, "vsdtc"), _DAY_KEYS, "n_vitals"
    )
    sources = [
        select_dated_records(ex, "exstdtc", "exdose"),
        select_dated_records(adae, "aestdtc", "aeterm"),
        select_dated_records(ds, "dsstdtc", "dsdecod"),
    ]
    daily_events = (
        union_all(sources, allow_missing_columns=True)
        .groupBy(*_DAY_KEYS)
        .agg(
            F.max("exdose").alias("dose_started"),
            F.collect_set("aeterm").alias("event_terms"),
            F.collect_set("dsdecod").alias("disposition_codes"),
        )
    )

    def sort_array_or_empty(name: str) -> Column:
        return F.sort_array(F.coalesce(name, F.array())).alias(name)

    day_no = F.row_number().over(Window.partitionBy("usubjid").orderBy("record_date"))
    return (
        vital_counts.join(daily_events, list(_DAY_KEYS), "full")
        .join(dm.select("usubjid", dtc_to_date("rfstdtc").alias("day_one")), "usubjid")
        .select(
            *_DAY_KEYS,
            day_no.alias("day_no"),
            study_day("record_date", "day_one").alias("study_day"),
            F.coalesce("n_vitals", F.lit(0)).alias("n_vitals"),
            "dose_started",
            sort_array_or_empty("event_terms"),
            sort_array_or_empty("disposition_codes"),
        )
    )
