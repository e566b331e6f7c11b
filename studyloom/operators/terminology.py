"""Mapping of collected verbatim terms to controlled terminology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join, union_all
from studyloom.operators.ordering import get_first_records


def build_dictionary(codelist: DataFrame, manual_map: DataFrame) -> DataFrame:
    """Build a lookup from each ``wording`` to its ``term_value``, source ``tier`` and ``entry_no``.

    The order of precedence is codelist collected values, codelist synonyms, then the manual map.
    Within a tier, the lowest ``entry_no`` is used. Preferred terms are never matched.
    """
    tiers = (
        ("collected", codelist, "collected_value"),
        ("synonym", codelist, "term_synonyms"),
        ("manual", manual_map, "collected_value"),
    )
    entries = union_all(
        table.select(
            F.col(source_col).alias("wording"),
            "term_value",
            F.lit(tier).alias("tier"),
            "entry_no",
            F.lit(precedence).alias("precedence"),
        )
        for precedence, (tier, table, source_col) in enumerate(tiers)
    )
    return get_first_records(entries, ["wording"], ["precedence", "entry_no"]).drop(
        "precedence"
    )


def map_terminology(
    df: DataFrame,
    input_col: str,
    dictionary: DataFrame,
    output_col: str,
    null_matches: bool = False,
) -> DataFrame:
    """Add the standard term for ``input_col`` as ``output_col``, with ``tier`` and ``entry_no``.

    Matching is exact, unmatched values yield nulls, and the row count is preserved.
    ``null_matches`` restores the legacy behaviour of mapping a null value to the first entry with
    a null ``wording``. This assigns spurious codes, so use it only to reconcile old runs.
    """
    lookup = dictionary.withColumnsRenamed(
        {"wording": input_col, "term_value": output_col}
    )
    return lookup_join(df, lookup, [input_col], null_matches=null_matches)
