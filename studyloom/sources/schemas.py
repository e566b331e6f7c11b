"""Schema definitions and validation for the input tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from studyloom.functions.columns import quoted
from studyloom.functions.dates import timestamp_ntz_lit


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# A record's position in its source. Spark tables are unordered, so the order is stored explicitly.
_ROW_ID_FIELD = StructField("row_id", LongType())
_RECEIVED_AT_FIELD = StructField("received_at", TimestampNTZType())

# Adverse event payload columns. An amendment overwrites all of them.
EVENT_COLUMNS = (
    "usubjid",
    "actarm",
    "aesoc",
    "aeterm",
    "aesev",
    "aeser",
    "trtemfl",
    "aestdtc",
    "aeendtc",
)

# Dates are declared as strings because they may be partial, e.g. "2023-04".
SCHEMAS = {
    "dm": StructType(
        [
            *_string_fields("usubjid", "studyid", "subjid", "siteid"),
            StructField("age", DoubleType()),
            *_string_fields(
                "ageu", "sex", "race", "ethnic", "armcd", "arm", "actarmcd", "actarm"
            ),
            *_string_fields("country", "rfstdtc", "rfendtc", "rfxstdtc", "rfxendtc"),
        ]
    ),
    "ds_raw": StructType(
        [
            _ROW_ID_FIELD,
            *_string_fields("study", "patnum", "form", "instance"),
            *_string_fields(
                "it_dsterm", "it_dsdecod", "othersp", "dsdtcol", "it_dsstdat"
            ),
            _RECEIVED_AT_FIELD,
        ]
    ),
    "ex": StructType(
        [
            _ROW_ID_FIELD,
            *_string_fields("usubjid", "extrt"),
            StructField("exdose", DoubleType()),
            *_string_fields("exstdtc", "exendtc"),
            _RECEIVED_AT_FIELD,
        ]
    ),
    "vs": StructType(
        [
            *_string_fields("usubjid", "vstestcd", "visit", "vsdtc"),
            StructField("vsstresn", DoubleType()),
            *_string_fields("vsstresc"),
            _RECEIVED_AT_FIELD,
        ]
    ),
    "adae": StructType(
        [_ROW_ID_FIELD, *_string_fields(*EVENT_COLUMNS), _RECEIVED_AT_FIELD]
    ),
    "ae_amendments": StructType(
        [
            StructField("amendment_id", LongType()),
            _ROW_ID_FIELD,
            StructField("is_deleted", BooleanType()),
            StructField("amended_at", TimestampNTZType()),
            *_string_fields(*EVENT_COLUMNS),
        ]
    ),
    "ae_export_lines": StructType(
        [StructField("line_id", LongType()), *_string_fields("file_name", "line_text")]
    ),
    "questions": StructType(
        [
            StructField("question_id", LongType()),
            *_string_fields("question"),
            StructField("asked_at", TimestampNTZType()),
            *_string_fields("reviewed_column", "reviewed_value"),
        ]
    ),
    "filter_specs": StructType(
        [StructField("spec_id", LongType()), *_string_fields("spec_json")]
    ),
    "study_ct": StructType(
        [
            StructField("entry_no", LongType()),
            *_string_fields("codelist_code", "term_code", "term_value"),
            *_string_fields("collected_value", "term_preferred_term", "term_synonyms"),
        ]
    ),
    "manual_map": StructType(
        [
            StructField("entry_no", LongType()),
            *_string_fields("collected_value", "term_value"),
        ]
    ),
}

# Record schema of the adverse event CSV files delivered by suppliers.
DELIVERED_EVENT_SCHEMA = StructType(
    [
        StructField("aeseq", IntegerType()),
        *_string_fields("usubjid", "aeterm", "aesoc", "aesev", "aestdtc", "trtemfl"),
    ]
)

# Source types that convert losslessly to each declared type.
_CONVERTIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


def standard_name(name: str) -> str:
    """Normalise a source column name, e.g. ``IT.DSTERM`` to ``it_dsterm``."""
    return name.lower().replace(".", "_")


def source_name(name: str) -> str:
    """Convert a column name to the source system's format, e.g. ``it_dsterm`` to ``IT.DSTERM``."""
    upper_name = name.upper()
    return (
        upper_name.replace("IT_", "IT.", 1)
        if upper_name.startswith("IT_")
        else upper_name
    )


def get_schema_subset(table_name: str, column_names: Collection[str]) -> StructType:
    """Return a table's declared schema restricted to the given columns."""
    return StructType(
        [field for field in SCHEMAS[table_name] if field.name in column_names]
    )


def check_schema(
    actual_schema: StructType, declared_schema: StructType, table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any declared columns that are missing or incompatible."""
    actual_types = {
        standard_name(field.name): field.dataType.simpleString()
        for field in actual_schema
    }
    errors = []
    for field in declared_schema:
        declared_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            declared_type,
            *_CONVERTIBLE_TYPES.get(declared_type, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")


def conform_columns(
    df: DataFrame,
    declared_schema: StructType,
    table_name: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Validate ``df``, apply the declared column names, types and order, and convert NaN to null."""
    check_schema(df.schema, declared_schema, table_name)
    source_fields = {standard_name(field.name): field for field in df.schema}
    columns = [
        _cast_to_declared(source_fields.pop(field.name), field)
        for field in declared_schema
    ]
    if keep_extra:
        columns.extend(quoted(field.name) for field in source_fields.values())
    return df.select(*columns)


def _cast_to_declared(source_field: StructField, declared_field: StructField) -> Column:
    column = quoted(source_field.name)
    if isinstance(source_field.dataType, TimestampType):
        # Convert to wall-clock time in UTC. A cast would use the session time zone.
        epoch = timestamp_ntz_lit(datetime(1970, 1, 1))
        column = F.timestamp_add("microsecond", F.unix_micros(column), epoch)
    elif source_field.dataType != declared_field.dataType:
        column = column.cast(declared_field.dataType)
    if isinstance(declared_field.dataType, DoubleType):
        column = F.nanvl(column, F.lit(None))
    return column.alias(declared_field.name)
