"""Helpers for adding columns to documents without name collisions with input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def nest_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with new columns."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased_columns)


def unnest_documents(nested_df: DataFrame, *new_columns: Column | str) -> DataFrame:
    """Undo ``nest_documents`` and append ``new_columns``, replacing columns of the same name."""
    new_names = {name.lower() for name in nested_df.select(*new_columns).columns}
    retained_names = (
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in new_names
    )
    retained_columns = (F.col("row")[name].alias(name) for name in retained_names)
    # The generator blocks predicate pushdown, so a later filter cannot evaluate a column twice.
    return nested_df.select(
        *retained_columns, F.inline(F.array(F.struct(*new_columns)))
    )


def with_struct_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Append the fields of a struct expression, computed once per row."""
    return unnest_documents(nest_documents(docs, fields=fields), "fields.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return F.transform(F.array(value), body)[0]
