"""Subject and event counts, denominators, and helpers for pivoting by arm.

Distinct counts are exact. Spark first shuffles by group and subject together, so a very common
term is distributed across all tasks.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import MISSING_TEXT
from studyloom.operators.joins import join_null_safe


def count_subjects_by(
    df: DataFrame, by: Sequence[str], output_col: str = "n_subjects"
) -> DataFrame:
    """Count distinct subjects per group."""
    return df.groupBy(*by).agg(F.count_distinct("usubjid").alias(output_col))


def count_records_by(df: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per group, including duplicates."""
    return df.groupBy(*by).agg(F.count("*").alias(output_col))


def count_subjects_with_total(
    df: DataFrame, by: Sequence[str], arm_col: str = "actarm"
) -> DataFrame:
    """Count distinct subjects per group and arm, and across arms in rows marked ``is_total``.

    The total is a separate distinct count, so a subject reported under two arms is counted once.
    """
    return df.groupingSets([[*by, arm_col], list(by)], *by, arm_col).agg(
        (F.grouping(arm_col) == 1).alias("is_total"),
        F.count_distinct("usubjid").alias("n_subjects"),
    )


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use with any other DataFrame."""
    return df.agg(F.count("*")).scalar()


def subject_count_subquery(df: DataFrame) -> Column:
    """Return the number of distinct subjects in ``df`` as a scalar subquery."""
    return count_subjects_by(df, []).scalar()


def attach_denominator(
    counts: DataFrame,
    population: DataFrame,
    by: Sequence[str],
    output_col: str = "denom",
) -> DataFrame:
    """Add the population size of each row's group, or null if the population lacks that group."""
    return join_null_safe(
        counts, count_records_by(population, by, output_col), by, "left"
    )


def attach_proportion(
    counts: DataFrame, population: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``denom`` and the unrounded ``proportion``, ``n_subjects / denom``."""
    with_denominator = attach_denominator(counts, population, by)
    return with_denominator.withColumn(
        "proportion", F.col("n_subjects") / F.col("denom")
    )


def list_arms(df: DataFrame, arm_col: str = "actarm") -> list[str | None]:
    """Collect the distinct arms in code point order, null last. Intended only for pivoting."""
    arms = [row[0] for row in df.select(arm_col).distinct().collect()]
    return sorted(arms, key=lambda name: (name is None, name))


def build_arm_column_names(
    arms: Iterable[str | None], taken: Iterable[str]
) -> dict[str, str | None]:
    """Map a unique column name to each arm, adding a numeric suffix on a name collision.

    Spark column names are case-insensitive, so ``PLACEBO`` collides with ``Placebo``.
    """
    used_names = {name.lower() for name in taken}
    arms_by_column = {}
    for arm in arms:
        column_name = base_name = MISSING_TEXT if arm is None else arm or "(blank)"
        suffix = 1
        while column_name.lower() in used_names:
            suffix += 1
            column_name = f"{base_name} ({suffix})"
        used_names.add(column_name.lower())
        arms_by_column[column_name] = arm
    return arms_by_column


def pivot_cells(position_col: str, value_col: str, n_columns: int, fill: str) -> Column:
    """Aggregate ``value_col`` into an array indexed by ``position_col``, which must be unique.

    ``fill`` applies only to positions without a row; null values stay null.
    """
    cells = F.map_from_entries(
        F.collect_list(F.struct(position_col, F.array(value_col)))
    )
    positions = F.sequence(F.lit(0), F.lit(n_columns - 1))
    defaults = F.map_from_arrays(
        positions, F.array_repeat(F.array(F.lit(fill)), n_columns)
    )
    return F.map_values(
        F.map_zip_with(
            defaults, cells, lambda _, default, cell: F.coalesce(cell, default)[0]
        )
    )
