"""Generic column expressions for missing values, recoding and ordered categories."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.conventions import MISSING_TEXT

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    escaped = name.replace("`", "``")
    return F.col(f"`{escaped}`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def is_non_missing(text: ColumnOrName) -> Column:
    """Check that a string is not null, empty or ``NA``."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin("", MISSING_TEXT)


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def first_non_missing(
    columns: Sequence[ColumnOrName], sentinels: Sequence[str] = (MISSING_TEXT,)
) -> Column:
    """Return the first non-null, non-sentinel value. Empty strings count as present."""
    values = [as_column(column) for column in columns]
    return F.coalesce(*(F.when(~value.isin(*sentinels), value) for value in values))


def assign_category(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    category = F.when(F.lit(False), default)
    for condition, label in rules:
        category = category.when(condition, label)
    return category.otherwise(default)


def matching_labels(rules: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for condition, label in rules))
    )


def recode(column: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Map values by exact match. Unmapped values become null."""
    column = as_column(column)
    return assign_category((column == value, label) for value, label in mapping.items())


def level_rank(column: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the value's 1-based position in ``levels``, or null if there is no exact match."""
    return recode(column, {level: rank for rank, level in enumerate(levels, 1)})


def level_at(rank: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the level at a 1-based rank (the inverse of ``level_rank``)."""
    return recode(rank, dict(enumerate(levels, 1)))
