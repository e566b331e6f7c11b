"""The standard disposition table (DS): how and when each subject entered and left the study."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import (
    DISPOSITION_EVENT,
    FORM_CATEGORIES,
    RANDOMIZED,
    VISIT_SCHEDULE,
)
from studyloom.functions.clinical import subject_id, visit_number
from studyloom.functions.columns import (
    assign_category,
    first_non_missing,
    is_non_missing,
    matching_labels,
    recode,
)
from studyloom.functions.dates import dtc_to_date, study_day, to_iso_date
from studyloom.operators.counting import attach_proportion, count_records_by
from studyloom.operators.joins import add_subject_columns
from studyloom.operators.ordering import (
    get_last_records,
    add_sequence_number,
    sort_and_number,
)
from studyloom.operators.skew import SkewedKeys
from studyloom.operators.terminology import map_terminology

# The columns of the disposition table, in their standard order.
DS_COLUMNS = (
    "studyid",
    "domain",
    "usubjid",
    "dsseq",
    "dsterm",
    "dsdecod",
    "dscat",
    "visitnum",
    "visit",
    "dsdtc",
    "dsstdtc",
    "dsstdy",
)

NO_EXIT = "NO EXIT RECORDED"


def standardise_forms(
    forms: DataFrame,
    dictionary: DataFrame,
    *,
    categories: Mapping[str, str] = FORM_CATEGORIES,
    schedule: Mapping[str, float] = VISIT_SCHEDULE,
    null_matches: bool = False,
) -> DataFrame:
    """Add the standard DS columns that can be derived row by row from the raw forms.

    ``is_kept`` flags forms with a term or a code, which are included in the disposition table.
    """
    coded = map_terminology(forms, "it_dsdecod", dictionary, "dsdecod", null_matches)
    return coded.withColumns(
        {
            "studyid": F.col("study"),
            "domain": F.lit("DS"),
            "usubjid": subject_id("study", "patnum"),
            "dsterm": first_non_missing(["it_dsterm", "othersp"]),
            "dscat": recode("form", categories).cast("string"),
            "visitnum": visit_number("instance", schedule),
            "visit": F.col("instance"),
            "dsdtc": to_iso_date("dsdtcol"),
            "dsstdtc": to_iso_date("it_dsstdat"),
        }
    ).withColumn("is_kept", F.coalesce("dsterm", "dsdecod").isNotNull())


def build_disposition_records(
    forms: DataFrame, dictionary: DataFrame, **kwargs
) -> DataFrame:
    """Build disposition records with ``row_id`` but without ``dsseq`` and ``dsstdy``.

    This needs no shuffle, so steps that use neither of those two columns should start here.
    Keyword arguments are passed to ``standardise_forms``.
    """
    columns = [name for name in DS_COLUMNS if name not in ("dsseq", "dsstdy")]
    standardised = standardise_forms(forms, dictionary, **kwargs)
    return standardised.filter("is_kept").select("row_id", *columns)


def add_disposition_sequence(
    records: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Add the per-subject sequence number ``dsseq``, in entry order rather than date order."""
    numbered = add_sequence_number(
        records, ["usubjid"], ["row_id"], "dsseq", skewed_keys
    )
    return numbered.withColumn("dsseq", F.col("dsseq").cast("int"))


def add_study_day(
    records: DataFrame,
    dm: DataFrame,
    skip_day_zero: bool = False,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add ``dsstdy``, the event's study day relative to the subject's reference start date."""
    joined = add_subject_columns(
        records, dm, dtc_to_date("rfstdtc").alias("day_one"), heavy=skewed_keys
    )
    day = study_day(F.col("dsstdtc").cast("date"), "day_one", skip_day_zero)
    return joined.withColumn("dsstdy", day.cast("double")).drop("day_one")


def build_disposition(
    records: DataFrame, dm: DataFrame, skip_day_zero: bool = False
) -> DataFrame:
    """Build the twelve-column DS table from the output of ``build_disposition_records``."""
    skewed_keys = SkewedKeys(records, ["usubjid"])
    numbered = add_disposition_sequence(records, skewed_keys)
    return add_study_day(numbered, dm, skip_day_zero, skewed_keys).select(*DS_COLUMNS)


def add_provenance(forms: DataFrame, source: str = "DS_RAW") -> DataFrame:
    """Add lineage columns: a consecutive record number, the source name and the patient number."""
    return sort_and_number(forms, ["row_id"], "oak_id").withColumns(
        {"raw_source": F.lit(source), "patient_number": F.col("patnum")}
    )


def trace_coding(forms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each form's code, matched dictionary entry and code under legacy null matching."""
    legacy = map_terminology(
        forms, "it_dsdecod", dictionary, "legacy_dsdecod", null_matches=True
    )
    has_reason = F.col("it_dsdecod").isNotNull()
    return legacy.select(
        "row_id",
        "it_dsdecod",
        F.when(has_reason, F.col("legacy_dsdecod")).alias("dsdecod"),
        F.when(has_reason, F.col("tier")).alias("tier"),
        F.when(has_reason, F.col("entry_no")).alias("entry_no"),
        "legacy_dsdecod",
    )


def legacy_disposition_changes(forms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return records ``added``, ``recoded`` or ``renumbered`` by the legacy rule for null reasons.

    These account for every difference between the current and legacy disposition tables.
    """

    def build_sequenced_records(null_matches: bool) -> DataFrame:
        records = build_disposition_records(
            forms, dictionary, null_matches=null_matches
        )
        return add_disposition_sequence(records.select("row_id", "usubjid", "dsdecod"))

    current = build_sequenced_records(null_matches=False)
    legacy = build_sequenced_records(null_matches=True)
    change_type = assign_category(
        [
            (F.isnull("dsseq"), "added"),
            (~F.col("dsdecod").eqNullSafe(F.col("legacy_dsdecod")), "recoded"),
            (F.col("dsseq") != F.col("legacy_dsseq"), "renumbered"),
        ]
    )
    return (
        legacy.withColumnsRenamed(
            {"dsdecod": "legacy_dsdecod", "dsseq": "legacy_dsseq"}
        )
        .join(current.drop("usubjid"), "row_id", "left")
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
    )


def unmapped_terms(ds: DataFrame) -> DataFrame:
    """List reported terms without a standard code for manual coding, most frequent first."""
    counts = count_records_by(
        ds.filter(F.col("dsdecod").isNull()), ["dsterm"], "n_records"
    )
    return sort_and_number(counts, [F.desc("n_records"), "dsterm"], "row_no")


def find_form_issues(
    forms: DataFrame, dictionary: DataFrame, dm: DataFrame
) -> DataFrame:
    """Return one row per issue for each dropped or partly populated form, with its raw values."""
    standardised = add_subject_columns(
        standardise_forms(forms, dictionary), dm, F.lit(True).alias("is_known")
    )
    findings = matching_labels(
        [
            (~F.col("is_kept"), "dropped"),
            (F.isnull("usubjid"), "missing_subject"),
            (F.isnotnull("usubjid") & F.isnull("is_known"), "unknown_subject"),
            (is_non_missing("it_dsdecod") & F.isnull("dsdecod"), "unknown_reason"),
            (
                is_non_missing("dsdtcol") & F.isnull("dsdtc"),
                "unreadable_collection_date",
            ),
            (
                is_non_missing("it_dsstdat") & F.isnull("dsstdtc"),
                "unreadable_event_date",
            ),
        ]
    )
    raw_columns = [name for name in forms.columns if name != "row_id"]
    return standardised.select(
        "row_id", F.explode(findings).alias("finding"), "usubjid", *raw_columns
    )


def summarise_disposition(
    ds: DataFrame, dm: DataFrame, tiebreaker: str = "dsseq"
) -> DataFrame:
    """Count subjects by study, planned arm and outcome (the code of their latest exit record).

    Null dates sort first. Ties on date resolve to the last record by ``tiebreaker``.
    """
    exits = ds.filter(
        (F.col("dscat") == DISPOSITION_EVENT) & (F.col("dsdecod") != RANDOMIZED)
    )
    latest_exits = get_last_records(
        exits.select("usubjid", "dsdecod", "dsstdtc", tiebreaker),
        ["usubjid"],
        ["dsstdtc", tiebreaker],
    )
    outcomes = dm.join(latest_exits, "usubjid", "left").withColumn(
        "outcome", F.coalesce("dsdecod", F.lit(NO_EXIT))
    )
    counts = count_records_by(outcomes, ["studyid", "arm", "outcome"], "n_subjects")
    return attach_proportion(counts, dm, ["studyid", "arm"])
