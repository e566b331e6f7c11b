"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs stray quotes and missing fields, so it is unsuitable when malformed
lines must be quarantined. These expressions accept only well-formed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.columns import ColumnOrName, as_column, is_non_missing

# A quoted (inner quotes doubled) or unquoted field. Possessive quantifiers prevent backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_csv_line(line: ColumnOrName, n_fields: int) -> Column:
    """Split a CSV line into an array, converting ``NA`` and empty fields to null.

    Return null unless the line has exactly ``n_fields`` well-formed fields.
    """
    terminated = F.concat(as_column(line), F.lit(","))
    is_valid = terminated.rlike(rf"\A(?:{_FIELD_PATTERN},){{{n_fields}}}\z")
    values = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")), _unquote_field
    )
    return F.when(
        is_valid,
        F.transform(values, lambda value: F.when(is_non_missing(value), value)),
    )
