"""The subject-level analysis table (ADSL): one row per subject, which every report starts from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import AGE_BANDS, AgeBand
from studyloom.functions.clinical import (
    age_band,
    age_band_code,
    has_result,
    is_intent_to_treat,
    population_flag,
    is_valid_dose,
)
from studyloom.functions.columns import assign_category
from studyloom.functions.dates import (
    dtc_to_date,
    has_complete_date,
    impute_datetime,
    time_imputation_flag,
)
from studyloom.operators.joins import union_all
from studyloom.operators.ordering import get_first_records

# The columns of the subject-level table, in their standard order.
ADSL_COLUMNS = (
    "studyid",
    "usubjid",
    "subjid",
    "siteid",
    "age",
    "ageu",
    "sex",
    "race",
    "ethnic",
    "armcd",
    "arm",
    "actarmcd",
    "actarm",
    "country",
    "rfstdtc",
    "rfendtc",
    "rfxstdtc",
    "rfxendtc",
    "trtsdt",
    "trtedt",
    "trtsdtm",
    "trtstmf",
    "agegr9",
    "agegr9n",
    "ittfl",
    "lstavldt",
)

# Sort order for a subject's doses: start time (unparseable values last), then entry order.
DOSE_ORDER = ("trtsdtm", "row_id")

# Output column for each source of the last-known-alive date, in tie-break order.
LAST_DATE_COLUMNS = {"VS": "vs_last", "AE": "ae_last", "DS": "ds_last", "EX": "ex_last"}


def derive_treatment_start(ex: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each subject's first valid dose with a complete start date.

    The result includes ``row_id``, ``trtsdtm``, ``trtstmf`` and any ``keep`` columns from the same
    exposure record. Supports streaming DataFrames.
    """
    doses = ex.filter(
        F.isnotnull("usubjid") & is_valid_dose() & has_complete_date("exstdtc")
    ).select(
        "usubjid",
        "row_id",
        *keep,
        impute_datetime("exstdtc").alias("trtsdtm"),
        time_imputation_flag("exstdtc").alias("trtstmf"),
    )
    return get_first_records(doses, ["usubjid"], DOSE_ORDER)


def last_known_alive(
    vs: DataFrame, adae: DataFrame, ds: DataFrame, ex: DataFrame
) -> DataFrame:
    """Return each subject's last date per source, the latest (``lstavldt``) and its ``source``.

    Dates come from vital signs with a result, adverse event onsets, disposition events and the
    ends of valid doses. The four tables are unioned and aggregated once, which needs a single
    shuffle of one row per subject per task. Supports streaming DataFrames.
    """
    date_sources = {
        "VS": (vs.filter(has_result()), "vsdtc"),
        "AE": (adae, "aestdtc"),
        "DS": (ds, "dsstdtc"),
        "EX": (ex.filter(is_valid_dose()), "exendtc"),
    }
    alive_dates = union_all(
        (
            df.select("usubjid", dtc_to_date(dtc).alias(LAST_DATE_COLUMNS[source]))
            for source, (df, dtc) in date_sources.items()
        ),
        allow_missing_columns=True,
    )
    latest_source = assign_category(
        (F.col(name) == F.col("lstavldt"), source)
        for source, name in LAST_DATE_COLUMNS.items()
    )
    return (
        alive_dates.groupBy("usubjid")
        .agg(*(F.max(name).alias(name) for name in LAST_DATE_COLUMNS.values()))
        .withColumn("lstavldt", F.greatest(*LAST_DATE_COLUMNS.values()))
        .withColumn("source", latest_source)
    )


def build_subject_level(
    dm: DataFrame,
    ex: DataFrame,
    vs: DataFrame,
    adae: DataFrame,
    ds: DataFrame,
    age_bands: Sequence[AgeBand] = AGE_BANDS,
) -> DataFrame:
    """Enrich demographics with treatment dates, age group, ITT flag and last-known-alive date.

    The other tables are aggregated to one row per subject before joining.
    """
    derived = dm.withColumns(
        {
            "trtsdt": dtc_to_date("rfxstdtc"),
            "trtedt": dtc_to_date("rfxendtc"),
            "agegr9": age_band("age", age_bands),
            "agegr9n": age_band_code("age", age_bands),
            "ittfl": population_flag(is_intent_to_treat()),
        }
    )
    return (
        derived.join(derive_treatment_start(ex), "usubjid", "left")
        .join(last_known_alive(vs, adae, ds, ex), "usubjid", "left")
        .select(*ADSL_COLUMNS)
    )


def trace_treatment_start(ex: DataFrame, dm: DataFrame) -> DataFrame:
    """Return each first dose's exposure record and its offset in days from the stated start."""
    stated_starts = dm.select("usubjid", dtc_to_date("rfxstdtc").alias("stated_start"))
    offset_days = F.datediff(F.col("trtsdtm").cast("date"), "stated_start")
    return (
        derive_treatment_start(ex, keep=["extrt", "exdose", "exstdtc"])
        .join(stated_starts, "usubjid", "left")
        .withColumn("days_from_stated", offset_days)
        .drop("stated_start")
    )


def trace_last_known_alive(
    dm: DataFrame, ex: DataFrame, vs: DataFrame, adae: DataFrame, ds: DataFrame
) -> DataFrame:
    """Left-join the subjects in demographics to the result of ``last_known_alive``."""
    return dm.select("usubjid").join(
        last_known_alive(vs, adae, ds, ex), "usubjid", "left"
    )
