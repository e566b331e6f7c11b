"""Cohort filters as JSON: ``{"target_column": "AETERM", "filter_value": "RASH"}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.columns import ColumnOrName

_SPEC_FIELDS = ("target_column", "filter_value")
_STRING_SCHEMA = (
    "documents array<struct<target_column: string, filter_value: string, end_mark: string>>, "
    "damaged string"
)
# Variants preserve each field's JSON type, which distinguishes the number 5 from the string "5".
_VARIANT_SCHEMA = "target_column variant, filter_value variant"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def filter_spec_json(
    target_column: ColumnOrName = "target_column",
    filter_value: ColumnOrName = "filter_value",
) -> Column:
    """Serialise a filter as compact JSON."""
    return F.to_json(
        F.named_struct(
            F.lit("target_column"), target_column, F.lit("filter_value"), filter_value
        )
    )


def parse_filter_spec(text: ColumnOrName) -> Column:
    """Parse a filter spec into a struct of two fields, each null unless it is a JSON string.

    The struct itself is null unless the input is exactly one valid JSON object. Spark's parser
    ignores content after the first value, so the input is wrapped in an array and followed by
    a sentinel that it cannot forge (its own hash). The sentinel must parse as the second element.
    """
    sentinel = F.md5(text)
    wrapped = F.format_string('{"documents": [%s, {"end_mark": "%s"}]}', text, sentinel)
    parse_results = F.struct(
        F.from_json(wrapped, _STRING_SCHEMA, _STRICT_JSON_OPTIONS).alias("as_text"),
        F.from_json(text, _VARIANT_SCHEMA).alias("typed"),
    )

    def extract_string_fields(parsed: Column) -> Column:
        as_text = parsed["as_text"]
        typed = parsed["typed"]
        spec, marker = (F.get(as_text["documents"], index) for index in (0, 1))
        is_object = (
            as_text["damaged"].isNull()
            & spec.isNotNull()
            & (marker["end_mark"] == sentinel)
        )

        def extract_field(name: str) -> Column:
            is_string = F.schema_of_variant(typed[name]) == "STRING"
            matches_last_value = typed[name].try_cast("string") == spec[name]
            return F.when(is_string & matches_last_value, spec[name]).alias(name)

        return F.when(is_object, F.struct(*map(extract_field, _SPEC_FIELDS)))

    # Bind the results to a lambda variable to avoid re-parsing the JSON on every reference.
    return F.transform(F.array(parse_results), extract_string_fields)[0]
