"""Formatting and parsing of report cells such as ``18 (25%)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyloom.functions.columns import ColumnOrName, as_column

# Cell value for a group in which no subject had the event.
EMPTY_CELL = "0 (0.0%)"


def percent(count: ColumnOrName, denominator: ColumnOrName, digits: int = 1) -> Column:
    """Return a decimal percentage rounded half to even, or null for a zero or null denominator.

    Decimal division keeps rounding ties exact: 3 of 2,000 is 0.15, which a double cannot represent.
    """
    numerator = (as_column(count).cast("long") * 100).cast("decimal(19,0)")
    percentage = F.try_divide(numerator, as_column(denominator).cast("decimal(19,0)"))
    return F.bround(percentage, digits)


def format_count_percent(count: ColumnOrName, percentage: ColumnOrName) -> Column:
    """Format as ``n (p%)`` without a trailing ``.0``. Return null if the percentage is null."""
    formatted = F.regexp_replace(as_column(percentage).cast("string"), r"\.0$", "")
    return F.concat(
        as_column(count).cast("string"), F.lit(" ("), formatted, F.lit("%)")
    )


def parse_cell_count(cell: ColumnOrName) -> Column:
    """Extract the count from a formatted cell."""
    return F.substring_index(cell, " ", 1).try_cast("long")


def parse_cell_percent(cell: ColumnOrName) -> Column:
    """Extract the percentage from a formatted cell."""
    return F.regexp_extract(cell, r"\((.*)%", 1).try_cast("double")


def format_id_preview(ids: ColumnOrName, max_ids: int = 5) -> Column:
    """Join the first ``max_ids`` ids into a string, appending ``...`` if truncated."""
    preview = F.array_join(F.slice(ids, 1, max_ids), ", ")
    return F.concat(preview, F.when(F.size(ids) > max_ids, "...").otherwise(""))
