"""Streaming sources that read input tables from Parquet files in a landing folder."""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from studyloom.concurrency import run_concurrently
from studyloom.functions.columns import any_of, assign_category, quoted
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import SCHEMAS, conform_columns

# Defaults, by type, for a column missing from a file. They never occur in real data, so they
# distinguish a missing column from a null. Booleans have no spare value, so they must not be null.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\uffffabsent'",
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623155E308D",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
    "boolean": "NULL",
}


def read_feed(
    landing: Folder, name: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files under ``landing/<name>`` recursively, using the declared schema.

    Files must arrive atomically, by rename, and may use the source system's column names.
    A file missing a declared column fails the stream before any of its batch is committed.
    """
    schema = SCHEMAS[name]
    source_fields = [
        StructField(
            variant,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_missing_sentinel(field)},
        )
        for field in schema
        for variant in _spellings(field.name)
    ]
    stream_df = (
        landing.spark.readStream.schema(StructType(source_fields))
        .options(recursiveFileLookup=True, maxFilesPerTrigger=max_files_per_batch)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet((landing / name).create().path)
    )
    sources = {field.name: _get_source_columns(field) for field in schema}
    missing_column = assign_category(
        (~any_of(is_present for is_present, _ in candidates), column)
        for column, candidates in sources.items()
    )
    error_message = F.format_string(
        "File %s: column %s is missing", "_metadata.file_path", missing_column
    )
    validated_df = stream_df.filter(
        F.isnull(F.assert_true(missing_column.isNull(), error_message))
    )
    columns = (
        assign_category(candidates).alias(column)
        for column, candidates in sources.items()
    )
    return conform_columns(validated_df.select(*columns), schema, name)


def _get_missing_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _spellings(name: str) -> list[str]:
    """Return every underscore/dot variant of ``name``. Spark is already case-insensitive."""
    return list(
        map("".join, product(*("_." if char == "_" else char for char in name)))
    )


def _get_source_columns(field: StructField) -> list[tuple[Column, Column]]:
    """Return a (present in the row's file, value) pair for each variant of the column name."""
    columns = map(quoted, _spellings(field.name))
    return [
        (~column.eqNullSafe(F.expr(_get_missing_sentinel(field))), column)
        for column in columns
    ]


def deliver(
    tables: Mapping[str, DataFrame], landing: Folder, n_batches: int
) -> Iterator[int]:
    """Deliver all rows of ``tables`` to their feeds in batches, yielding after each batch."""
    staging = landing.create_temporary("_waiting")
    bucket = F.pmod(F.xxhash64("*"), F.lit(n_batches))

    def stage_table(name: str) -> None:
        bucketed_df = tables[name].withColumn("instalment", bucket)
        bucketed_df.write.partitionBy("instalment").parquet((staging / name).path)

    run_concurrently(landing.spark, *(partial(stage_table, name) for name in tables))
    for batch_index in range(n_batches):
        for name in tables:
            batch_folder = staging / name / f"instalment={batch_index}"
            if batch_folder.exists():
                batch_folder.move_to(
                    (landing / name).create() / f"instalment-{batch_index}"
                )
        yield batch_index
