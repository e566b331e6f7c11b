"""Data profiling: table shape, value frequencies and missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from studyloom.conventions import MISSING_TEXT
from studyloom.functions.columns import all_of, quoted
from studyloom.operators.counting import count_records_by
from studyloom.sources.lookups import create_literal_table


def build_frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value, including null, in one pass. Return ``column_name``, ``value`` and ``n``."""
    string_df = df.select(
        *(quoted(name).cast("string").alias(name) for name in columns)
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value")
    return count_records_by(unpivoted, ["column_name", "value"], "n")


def profile_dataset(
    df: DataFrame, frequency_columns: Sequence[str], missing_columns: Sequence[str]
) -> DataFrame:
    """Return data quality metrics as ``metric``, ``column_name``, ``value`` and ``n``.

    The metrics are ``rows``, ``columns``, ``frequency`` (value counts for ``frequency_columns``)
    and ``missing`` (null counts for ``missing_columns``).
    """

    def build_metric(name: str, n: Column, column_name: str | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("metric"),
            F.lit(column_name).cast("string").alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            n.cast("long").alias("n"),
        )

    totals = F.array(
        build_metric("rows", F.count("*")),
        build_metric("columns", F.lit(len(df.columns))),
        *(
            build_metric("missing", F.count_if(quoted(name).isNull()), name)
            for name in missing_columns
        ),
    )
    profile = df.agg(totals.alias("totals")).select(F.inline("totals"))
    if not frequency_columns:
        return profile
    frequencies = build_frequency_table(df, frequency_columns).withColumn(
        "metric", F.lit("frequency")
    )
    return profile.unionByName(frequencies)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the table shape and missing and distinct counts per column, even for an empty table.

    All metrics derive from a single count of (column, value) pairs. Values are stored in a struct
    with one field per data type, because casting numbers and timestamps to strings would be slow.
    """
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    slot_types = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }

    def to_typed_struct(field: StructField) -> Column:
        values = (
            (
                quoted(field.name)
                if field.dataType == data_type
                else F.lit(None).cast(data_type)
            ).alias(slot)
            for slot, data_type in slot_types.items()
        )
        return F.struct(*values).alias(field.name)

    unpivoted = df.select(*map(to_typed_struct, df.schema)).unpivot(
        [], None, "column_name", "value"
    )
    counts = count_records_by(
        unpivoted.select("column_name", "value.*"), ["column_name", *slot_types], "n"
    )
    column_names_df = create_literal_table(
        df.sparkSession, zip(df.columns), "column_name string"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    string_value = F.col("slot_0")
    is_null = all_of(map(F.isnull, slot_types))
    return (
        counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(F.lit(True)).alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            count_rows_where(is_null).alias("n_null"),
            count_rows_where(string_value == "").alias("n_empty"),
            count_rows_where(string_value == MISSING_TEXT).alias("n_na_text"),
            F.count_if(~is_null).alias("n_distinct"),
        )
    )
