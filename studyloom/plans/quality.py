"""Data quality checks and profiling for the input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.functions.columns import any_of, assign_category
from studyloom.functions.csv_lines import split_csv_line
from studyloom.functions.dates import classify_dtc, dtc_to_date, has_complete_date
from studyloom.operators.counting import count_records_by, row_count_subquery
from studyloom.operators.joins import add_subject_columns, lookup_join, union_all
from studyloom.operators.profiling import build_frequency_table, profile_columns
from studyloom.sources.schemas import DELIVERED_EVENT_SCHEMA

# The start date column and optional end date column of each table.
DATE_COLUMNS = {
    "ex": ("exstdtc", "exendtc"),
    "vs": ("vsdtc",),
    "adae": ("aestdtc", "aeendtc"),
}

# Derivations compare these columns exactly, so spelling variants do not match.
CATEGORICAL_COLUMNS = {
    "dm": ("sex", "arm", "armcd", "actarm"),
    "ds_raw": ("form", "instance", "it_dsdecod"),
    "ex": ("extrt",),
    "vs": ("vstestcd", "visit"),
    "adae": ("actarm", "aesoc", "aesev", "trtemfl"),
}


def _union_labelled_results(results: Mapping[str, DataFrame]) -> DataFrame:
    labelled = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return union_all(labelled)


def profile_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile table shape and each column's distinct values and three kinds of missing value."""
    return _union_labelled_results(
        {name: profile_columns(df) for name, df in tables.items()}
    )


def build_frequency_tables(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the count and proportion of every value in each table's categorical columns."""
    return _union_labelled_results(
        {
            name: build_frequency_table(df, columns[name]).withColumn(
                "share", F.col("n") / row_count_subquery(df)
            )
            for name, df in tables.items()
        }
    )


def profile_date_quality(
    tables: Mapping[str, DataFrame],
    dm: DataFrame,
    columns: Mapping[str, Sequence[str]] = DATE_COLUMNS,
) -> DataFrame:
    """Count complete, partial and unparseable values per study and date column."""
    classified_dates = union_all(
        df.unpivot("usubjid", list(columns[name]), "column_name", "dtc")
        for name, df in tables.items()
    ).withColumn("kind", classify_dtc("dtc"))
    return (
        count_records_by(classified_dates, ["usubjid", "column_name", "kind"], "n")
        .join(dm, "usubjid", "left")
        .groupBy("studyid", "column_name", "kind")
        .agg(F.sum("n").alias("n"))
    )


def validate_records(
    records: DataFrame, dm: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    """Add ``status``: ``ok`` or the record's first failed check. Missing and partial dates pass."""
    parsed_dates = {f"_{name}_date": dtc_to_date(name) for name in date_columns}
    start = F.col(next(iter(parsed_dates)))
    end = F.col(next(reversed(parsed_dates)))
    has_unparseable_date = any_of(
        has_complete_date(raw_column) & F.isnull(parsed_column)
        for raw_column, parsed_column in zip(date_columns, parsed_dates, strict=True)
    )
    status = assign_category(
        [
            (F.isnull("usubjid"), "missing_subject"),
            (F.isnull("_is_known"), "unknown_subject"),
            (has_unparseable_date, "unreadable_date"),
            (end < start, "ends_before_start"),
        ],
        default="ok",
    )
    return (
        add_subject_columns(records, dm, F.lit(True).alias("_is_known"))
        .withColumns(parsed_dates)
        .withColumn("status", status)
        .drop("_is_known", *parsed_dates)
    )


def summarise_validation(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct subjects per table and validation status."""
    statuses = _union_labelled_results(
        {name: df.select("usubjid", "status") for name, df in validated_tables.items()}
    )
    return statuses.groupBy("table_name", "status").agg(
        F.count("*").alias("n_rows"), F.count_distinct("usubjid").alias("n_subjects")
    )


def double_entries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_id`` of each duplicate record, with the original's as ``first_row_id``.

    Duplicates inflate record counts, so data management queries the site about each of them.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        records = df.drop("received_at")
        value_columns = records.drop("row_id").columns
        duplicate_groups = (
            records.groupBy(*value_columns)
            .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_entries"))
            .filter(F.col("n_entries") > 1)
        )
        matched = lookup_join(
            records, duplicate_groups, value_columns, "inner", null_matches=True
        ).drop(*value_columns)
        return matched.filter(F.col("row_id") != F.col("first_row_id"))

    return _union_labelled_results(
        {name: find_duplicates(df) for name, df in tables.items()}
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each supplier CSV line into typed fields and a ``status``, skipping header lines.

    The status is ``bad_shape`` for malformed CSV or a wrong field count, and ``bad_number`` for an
    invalid sequence number. Fields are populated only for ``ok`` lines.
    """
    schema = DELIVERED_EVENT_SCHEMA
    is_header = F.coalesce(F.col("line_text").rlike('^(AESEQ|"AESEQ")'), F.lit(False))
    fields = F.col("_fields")
    status = assign_category(
        [
            (fields.isNull(), "bad_shape"),
            (~fields[0].rlike(r"^\d{1,9}\z"), "bad_number"),
        ],
        default="ok",
    )
    typed_columns = {
        field.name: F.when(F.col("status") == "ok", fields[index]).cast(field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        lines.filter(~is_header)
        .withColumn("_fields", split_csv_line("line_text", len(schema)))
        .withColumn("status", status)
        .withColumns(typed_columns)
        .drop("_fields")
    )
