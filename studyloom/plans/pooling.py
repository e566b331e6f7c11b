"""Pool adverse events from two suppliers into one table with row-level lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.joins import add_subject_columns
from studyloom.operators.skew import SkewedKeys
from studyloom.sources.schemas import EVENT_COLUMNS

POOLED_COLUMNS = ("source", "source_id", *EVENT_COLUMNS, "file_name", "n_lines")

_RECORD_KEY = ("usubjid", "aeseq")
_LINE_VALUE_COLUMNS = ("file_name", "aesoc", "aeterm", "aesev", "trtemfl", "aestdtc")


def deduplicate_supplier_records(lines: DataFrame) -> DataFrame:
    """Deduplicate valid supplier lines across files by subject and sequence number.

    Each record takes its values and ``source_id`` from the line with the highest ``line_id``, and
    ``n_lines`` counts its lines. Lines with a null in either key column cannot be matched, so they
    remain separate records.
    """
    null_key_line_id = F.when(F.isnull("usubjid") | F.isnull("aeseq"), F.col("line_id"))
    return (
        lines.groupBy(*_RECORD_KEY, null_key_line_id)
        .agg(
            F.max("line_id").alias("source_id"),
            F.max_by(F.struct(*_LINE_VALUE_COLUMNS), "line_id").alias("last_line"),
            F.count("*").alias("n_lines"),
        )
        .select("source_id", "usubjid", "last_line.*", "n_lines")
    )


def pool_events(events: DataFrame, parsed_lines: DataFrame, dm: DataFrame) -> DataFrame:
    """Union ``main`` events and ``supplier`` records, keyed by ``source`` and ``source_id``.

    The sources report different events, so there is no deduplication between them. Supplier records
    have no arm, which is joined from demographics, and no seriousness or end date, which stay null.
    """
    valid_lines = parsed_lines.filter(F.col("status") == "ok")
    skewed_keys = SkewedKeys(valid_lines, ["usubjid"])
    supplier_events = add_subject_columns(
        deduplicate_supplier_records(valid_lines), dm, "actarm", heavy=skewed_keys
    )
    return (
        events.withColumns({"source": F.lit("main"), "source_id": F.col("row_id")})
        .unionByName(
            supplier_events.withColumn("source", F.lit("supplier")),
            allowMissingColumns=True,
        )
        .select(*POOLED_COLUMNS)
    )
