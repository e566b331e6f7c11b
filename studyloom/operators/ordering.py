"""Row numbering, ranking and ordered deduplication without sorting a large group in one task.

A plain window sends a whole group, or the whole table, to a single task. Here large groups are
range partitioned and numbered in parallel, and only the partition totals are combined. Spark
samples the data to choose range boundaries, so a checkpoint is needed to keep them stable.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from studyloom.functions.columns import ColumnOrName, as_column
from studyloom.operators.joins import join_null_safe
from studyloom.operators.skew import SkewedKeys
from studyloom.sources.scratch import checkpoint_dataframe

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_BITS = 33


def sort_and_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number. ``order_by`` must have no ties.

    Reuses the range partitions from Spark's sort, so numbering needs no extra shuffle of the rows.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    partitions = range(max(partition_sizes, default=0))
    start_offsets = list(
        accumulate((partition_sizes.get(index, 0) for index in partitions), initial=1)
    )
    start_offset = F.lit(np.array(start_offsets, dtype=np.int64))[partition_id]
    return sorted_df.withColumn(
        output_col, start_offset + F.col(output_col) % 2**_ROW_BITS
    )


def add_sequence_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return add_running_total(df, by, order_by, F.lit(1), output_col, skewed_keys)


def add_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
    output_col: str,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group. ``order_by`` must have no ties.

    Only groups in ``skewed_keys`` are range partitioned, unless that list may be truncated. Skewed
    keys are detected if not provided. Null keys form a regular group.
    """
    skewed_keys = SkewedKeys(df, by) if skewed_keys is None else skewed_keys
    if skewed_keys.may_be_more:
        return _add_range_partitioned_total(df, by, order_by, amount, output_col)
    window_total = F.sum(amount).over(_cumulative_window(by, order_by))
    if not skewed_keys:
        return df.withColumn(output_col, window_total)
    skewed_df = _add_range_partitioned_total(
        df.filter(skewed_keys.is_heavy), by, order_by, amount, output_col
    )
    return (
        df.filter(~skewed_keys.is_heavy)
        .withColumn(output_col, window_total)
        .unionByName(skewed_df)
    )


def _cumulative_window(
    by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _add_range_partitioned_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*by, "_range"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one offset per partition, since only its first group can span the previous partition.
    offsets = F.broadcast(
        partitioned.groupBy(*keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(*keys, F.sum("_amount").over(preceding_window).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    total = F.coalesce("_carried", F.lit(0)) + F.sum(amount).over(
        _cumulative_window(keys, order_by)
    )
    joined = join_null_safe(partitioned, offsets, keys, "left")
    return joined.withColumn(output_col, total).drop("_range", "_carried")


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, numbered from 1. Ties add no extra rows.

    Spark pushes the limit into each task, so a task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if by:
        return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)
    return df.orderBy(*order_by).limit(k).withColumn(output_col, row_number)


def nulls_last_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build a struct sort key that orders by each column ascending, with nulls last."""
    parts = (
        part for column in columns for part in (F.isnull(column), as_column(column))
    )
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def get_first_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first record of each group in ascending order, with nulls last.

    Uses an aggregation, so it reduces rows before the shuffle and also supports streaming.
    """
    return _select_row_per_group(
        df, by, F.min_by(_non_key_struct(df, by), nulls_last_key(order_by))
    )


def get_last_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last record of each group in ascending order, with nulls first."""
    return _select_row_per_group(
        df, by, F.max_by(_non_key_struct(df, by), F.struct(*order_by))
    )


def _non_key_struct(df: DataFrame, by: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in by))


def _select_row_per_group(
    df: DataFrame, by: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*by).agg(agg_expr.alias("_chosen")).select(*by, "_chosen.*")
