"""Load input tables by name from files or a catalog."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from studyloom.concurrency import run_concurrently
from studyloom.functions.dates import timestamp_ntz_lit
from studyloom.operators.ordering import sort_and_number
from studyloom.sources.csv_files import read_csv, read_header
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import (
    SCHEMAS,
    conform_columns,
    get_schema_subset,
    standard_name,
)

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class CsvOptions:
    """CSV read options. Exports from other tools lack ``row_id`` and ``received_at``."""

    # Generate row_id if the column is missing, ordered by file name and position in the file.
    number_rows: bool = False
    # Default value to use if the received_at column is missing.
    received_at: datetime | None = None
    # Assume no field contains a line break, so large files can be split across tasks.
    single_line: bool = False


def load_domain(
    spark: SparkSession,
    root: str,
    name: str,
    keep_extra: bool = False,
    csv: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Load an input table and validate it against its declared schema.

    ``root`` is a folder containing ``<name>.parquet`` or ``<name>.csv`` (a file or a folder of
    files), or ``catalog:<database>``. Undeclared columns are dropped unless ``keep_extra`` is set.
    """
    return conform_columns(
        _read_table(spark, str(root), name, csv), SCHEMAS[name], name, keep_extra
    )


def _read_table(
    spark: SparkSession, root: str, name: str, options: CsvOptions
) -> DataFrame:
    if root.startswith(CATALOG_PREFIX):
        return spark.table(f"{root.removeprefix(CATALOG_PREFIX)}.{name}")
    parquet_source, csv_source = (
        Folder(spark, root) / f"{name}.{suffix}" for suffix in ("parquet", "csv")
    )
    if parquet_source.exists():
        return spark.read.parquet(parquet_source.path)
    if csv_source.exists():
        return _read_csv_export(spark, csv_source.path, SCHEMAS[name], options)
    raise FileNotFoundError(
        f"Neither {parquet_source.path} nor {csv_source.path} exists"
    )


def _read_csv_export(
    spark: SparkSession, path: str, declared_schema: StructType, options: CsvOptions
) -> DataFrame:
    """Read CSV with the declared types, matching columns by normalised name in any order."""
    declared_types = {field.name: field.dataType for field in declared_schema}
    header = read_header(spark, path)
    fields = [
        StructField(name, declared_types.get(standard_name(name), StringType()))
        for name in header
    ]
    df = read_csv(spark, path, StructType(fields), multi_line=not options.single_line)
    missing_columns = declared_types.keys() - map(standard_name, header)
    if options.number_rows and "row_id" in missing_columns:
        sort_keys = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        keyed_df = df.withColumn("_place", F.struct(*sort_keys))
        df = sort_and_number(keyed_df, ["_place"], "row_id").drop("_place")
    if options.received_at and "received_at" in missing_columns:
        df = df.withColumn("received_at", timestamp_ntz_lit(options.received_at))
    return df


class Domains:
    """Input tables under one root, loaded and validated on first access, e.g. ``domains["dm"]``.

    ``overrides`` supplies tables from other sources, such as a built-in codelist.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: Mapping[str, DataFrame] | None = None,
        csv: CsvOptions = CsvOptions(),
    ):
        self.spark = spark
        self.root = str(root)
        self._csv = csv
        self._stored = dict(overrides or {})
        self._checked: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        df = self.whole(name)
        extra_columns = df.columns[len(SCHEMAS[name]) :]
        return df.drop(*extra_columns) if extra_columns else df

    def whole(self, name: str) -> DataFrame:
        """Return a validated table, including its undeclared columns."""
        if name not in self._checked:
            raw_df = self._as_stored(name)
            self._checked[name] = conform_columns(
                raw_df, SCHEMAS[name], name, keep_extra=True
            )
        return self._checked[name]

    def load(self, *names: str) -> list[DataFrame]:
        """Load tables concurrently. Jobs call this first to fail fast on invalid input."""
        uncached_names = [
            name for name in dict.fromkeys(names) if name not in self._checked
        ]
        run_concurrently(
            self.spark, *(partial(self.whole, name) for name in uncached_names)
        )
        return [self[name] for name in names]

    def load_with(self, **required_columns: Collection[str]) -> list[DataFrame]:
        """Load tables like ``load``, but require only the columns listed for each table."""

        def load_table(name: str) -> DataFrame:
            raw_df = self._as_stored(name)
            selected_columns = {
                *required_columns[name],
                *map(standard_name, raw_df.columns),
            }
            return conform_columns(
                raw_df, get_schema_subset(name, selected_columns), name
            )

        return run_concurrently(
            self.spark, *(partial(load_table, name) for name in required_columns)
        )

    def _as_stored(self, name: str) -> DataFrame:
        if name not in self._stored:
            self._stored[name] = _read_table(self.spark, self.root, name, self._csv)
        return self._stored[name]
