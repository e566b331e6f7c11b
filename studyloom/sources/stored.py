"""Output tables with atomic commits, on plain Parquet or CSV.

Overwriting a folder in place leaves a corrupt table if the job fails mid-write. So every write
goes to a new subfolder, and a small commit log entry written afterwards lists the subfolders
(parts) that now make up the table::

    ds/_journal/00000002.json     {"parts": ["v2-9c1f04aa"], "schema": ..., "notes": ...}
    ds/v1-5be2d7c3/*.parquet      superseded
    ds/v2-9c1f04aa/*.parquet      current

Nothing is deleted: retention is up to the storage owner, and ``superseded`` lists the folders
that can be removed. A table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from studyloom.functions.columns import quoted
from studyloom.operators.joins import (
    bloom_prefilter,
    can_broadcast,
    lookup_join,
    union_all,
)
from studyloom.session import WRITE_DEFAULTS, apply_defaults
from studyloom.sources.csv_files import read_csv, write_csv
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import materialise_to_parquet

Transform = Callable[[DataFrame], DataFrame]

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Maximum number of lookup keys pushed down to the Parquet reader for data skipping.
_MAX_PUSHDOWN_KEYS = 1000

_log = logging.getLogger(__name__)


class CommitLog:
    """Versioned JSON entries in a folder. The latest entry is the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def __len__(self) -> int:
        """Return the latest version, using binary search to stay fast on long logs."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        version = len(self)
        return (
            json.loads(self._folder.read_text(self._file_name(version)))
            if version
            else {}
        )

    def record(self, entry: Mapping[str, Any]) -> None:
        text = json.dumps(entry, indent=2, ensure_ascii=False, default=str)
        self._folder.write_text(self._file_name(len(self) + 1), text)

    def _has(self, version: int) -> bool:
        return (self._folder / self._file_name(version)).exists()

    @staticmethod
    def _file_name(version: int) -> str:
        return f"{version:08d}.json"


class StoredTable:
    """A table with a stored schema and atomic writes, so readers never see a partial write.

    Keyword arguments of a write are *notes*: small JSON metadata values committed with the rows,
    such as the last batch applied. A note persists until a later write overwrites it.
    """

    _PART_PREFIX = "v"

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = list(partition_by)
        self._journal = CommitLog(folder / "_journal")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def notes(self) -> dict[str, Any]:
        return self._journal.latest().get("notes", {})

    def locations(self) -> list[str]:
        """Return the folders that hold the current rows, for external readers."""
        return self.parts()

    def parts(self) -> list[str]:
        """Return the paths of the table's current parts, oldest first."""
        return [(self.folder / part).path for part in self._state()["parts"]]

    def superseded(self) -> list[str]:
        """Return the unreferenced folders left by replaced or uncommitted writes."""
        current_paths = self.parts()

        def find_unreferenced(folder: Folder) -> list[str]:
            if folder.path in current_paths:
                return []
            if not any(path.startswith(f"{folder.path}/") for path in current_paths):
                return [folder.path]
            return [
                path
                for name in _list_partitions(folder)
                for path in find_unreferenced(folder / name)
            ]

        version_dirs = (name for name in self.folder.names() if name.startswith("v"))
        return [
            path
            for name in version_dirs
            for path in find_unreferenced(self.folder / name)
        ]

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            self._commit([], schema, {})

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        self._commit([self._write_part(df)], df.schema, notes)
        return self.read()

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows, which must match the table's schema."""
        parts = self._journal.latest().get("parts", [])
        self._commit([*parts, self._write_part(df)], df.schema, notes)

    def read(self) -> DataFrame:
        return union_all(self._read_parts())

    def _state(self) -> dict[str, Any]:
        state = self._journal.latest()
        if not state:
            raise FileNotFoundError(
                f"No complete table has been written to {self.folder.path}"
            )
        return state

    def _commit(
        self, parts: list[str], schema: StructType, notes: Mapping[str, Any]
    ) -> None:
        entry = {
            "kind": type(self).__name__,
            "parts": parts,
            "notes": {**self.notes(), **notes},
        }
        self._journal.record({**entry, "schema": schema.jsonValue()})
        _log.info("Published %s", self.folder.path)

    def _write_part(self, df: DataFrame) -> str:
        part = f"{self._PART_PREFIX}{len(self._journal) + 1}-{uuid.uuid4().hex[:8]}"
        self._write_files(df, (self.folder / part).path)
        return part

    def _read_parts(self) -> list[DataFrame]:
        """Return one DataFrame per part, oldest first, or one empty DataFrame if there are none."""
        schema = self._schema()
        part_dfs = [self._read_files(path, schema) for path in self.parts()]
        return part_dfs or [create_literal_table(self.folder.spark, [], schema)]

    def _schema(self) -> StructType:
        state = self._state()
        if state["kind"] != type(self).__name__:
            raise TypeError(f"{self.folder.path} must be read as a {state['kind']}")
        return StructType.fromJson(state["schema"])

    def _write_files(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            # Not restored afterwards: a concurrent write may have been planned without a sort.
            apply_defaults(df.sparkSession, WRITE_DEFAULTS)
        df.write.parquet(path, partitionBy=self.partition_by or None)

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        df = self.folder.spark.read.schema(schema).parquet(path)
        return df.select(*map(quoted, schema.names)) if self.partition_by else df


class CsvTable(StoredTable):
    """A CSV-backed table for tools that cannot read Parquet. Empty strings read back as null."""

    def __init__(self, folder: Folder):
        super().__init__(folder)

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        return read_csv(self.folder.spark, path, schema, line_end="\n")


class PartitionedTable(StoredTable):
    """A stored table that supports partition overwrite on its first partition column.

    The commit log lists the leaf folders, such as ``version_id=2-9c1f04aa/by_study=A``. Their
    files include the partition columns, so any tool can read them directly.
    """

    # Making the version a partition column lets a single scan read the folders of all writes.
    _PART_PREFIX = "version_id="

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        self._commit(self._write_partitions(df), df.schema, notes)
        return self.read()

    def append(self, df: DataFrame, **notes: Any) -> None:
        parts = self._journal.latest().get("parts", [])
        self._commit([*parts, *self._write_partitions(df)], df.schema, notes)

    def replace_partition(self, value: str | None, df: DataFrame) -> None:
        """Overwrite a partition with its rows in ``df``, even if none. Treats ``""`` as null."""
        column = self.partition_by[0]
        partition_dir = f"by_{column}={value or _NULL_PARTITION}"
        other_parts = [
            part
            for part in self._state()["parts"]
            if unquote(part.split("/")[1]) != partition_dir
        ]
        in_partition = (
            F.col(column) == value if value else F.isnull(F.nullif(column, F.lit("")))
        )
        self._commit(
            [*other_parts, *self._write_partitions(df.filter(in_partition))],
            df.schema,
            {},
        )

    def read(self) -> DataFrame:
        schema, paths = self._schema(), self.parts()
        if not paths:
            return create_literal_table(self.folder.spark, [], schema)
        aliases = {name: f"by_{name}" for name in self.partition_by}
        partition_fields = (
            StructField(alias, schema[name].dataType) for name, alias in aliases.items()
        )
        reader = self.folder.spark.read.schema(StructType([*schema, *partition_fields]))
        # Read partition values from the folder names to enable partition pruning.
        columns = (quoted(aliases.get(name, name)).alias(name) for name in schema.names)
        reader = reader.option("basePath", self.folder.path)
        return reader.parquet(*map(_escape_glob, paths)).select(*columns)

    def _write_partitions(self, df: DataFrame) -> list[str]:
        parts = [self._write_part(df)]
        for _ in self.partition_by:
            parts = [
                f"{parent}/{name}"
                for parent in parts
                for name in _list_partitions(self.folder / parent)
            ]
        return parts

    def _write_files(self, df: DataFrame, path: str) -> None:
        # Rebalancing avoids small files while still splitting a skewed partition across tasks.
        partition_cols = {f"by_{name}": F.col(name) for name in self.partition_by}
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        rebalanced_df.withColumns(partition_cols).write.parquet(
            path, partitionBy=list(partition_cols)
        )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _list_partitions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if "=" in name]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where a merge writes only the changed rows.

    Reads return the latest row for each key, or aggregate the key's rows if ``totals`` maps the
    non-key columns to aggregate functions such as ``F.sum``. Key matching is null-safe.

    Tiered compaction keeps reads cheap: every ``fold_size`` parts at one level are compacted into
    a single part at the next, so a small change never triggers a full table rewrite.

    Files are sorted by ``lookup_key``, one of the key columns, and have a Bloom filter on it.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]] | None = None,
        fold_size: int = 8,
        lookup_key: str | None = None,
    ):
        super().__init__(folder)
        self.keys = list(keys)
        self._totals = totals
        self._fold_size = fold_size
        self._lookup_key = lookup_key

    def locations(self) -> list[str]:
        """Return the folder that holds the current rows. After a merge, call ``compact`` first."""
        if len(self.parts()) > 1:
            raise RuntimeError(
                f"{self.folder.path} has changes stored apart; compact it first"
            )
        return self.parts()

    def compact(self) -> None:
        """Rewrite the current rows into a single folder that external tools can read."""
        self.replace(self.read())

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        return super().replace(df, **notes, times_folded=[])

    def merge(self, changes_df: DataFrame, **notes: Any) -> None:
        """Upsert ``changes_df``, which must have at most one row per key."""
        levels = [*self.notes().get("times_folded", []), 0]
        self.append(changes_df, **notes, times_folded=levels)
        fan_in = self._fold_size
        while levels[-fan_in:] == levels[-1:] * fan_in:
            levels[-fan_in:] = [levels[-1] + 1]
            compacted_df = self._combine(self._read_parts()[-fan_in:])
            parts = [*self._state()["parts"][:-fan_in], self._write_part(compacted_df)]
            self._commit(parts, compacted_df.schema, {"times_folded": levels})

    def read(self) -> DataFrame:
        """Return the current rows. Base part rows are shuffled only if they may have changed."""
        base_df, *change_dfs = self._read_parts()
        if not change_dfs:
            return base_df
        changed_keys_df = union_all(change_dfs).select(*self.keys)
        if can_broadcast(changed_keys_df) and not self._totals:
            unchanged_df = lookup_join(
                base_df, changed_keys_df, self.keys, "anti", null_matches=True
            )
        else:
            unchanged_df = bloom_prefilter(base_df, changed_keys_df, self.keys, "anti")
            change_dfs.insert(0, bloom_prefilter(base_df, changed_keys_df, self.keys))
        return unchanged_df.unionByName(self._combine(change_dfs))

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose ``lookup_key`` is in ``keys_df``. Matching is null-safe.

        Small key sets are pushed down to read only matching row groups. Larger ones take one scan.
        """
        key = self._lookup_key
        part_dfs = self._read_parts()
        keys_df = keys_df.select(key).distinct()
        values = [row[0] for row in keys_df.take(_MAX_PUSHDOWN_KEYS + 1)]
        if len(values) > _MAX_PUSHDOWN_KEYS:
            keys_df = materialise_to_parquet(keys_df, "wanted-keys")
            candidates_df = self._combine(
                [bloom_prefilter(df, keys_df, [key]) for df in part_dfs]
            )
            return lookup_join(candidates_df, keys_df, [key], "semi", null_matches=True)
        key_filter = F.col(key).isin([value for value in values if value is not None])
        if None in values:
            key_filter |= F.isnull(key)
        return self._combine([df.filter(key_filter) for df in part_dfs])

    def _write_files(self, df: DataFrame, path: str) -> None:
        if self._lookup_key is None:
            return super()._write_files(df, path)
        index_options = {
            f"parquet.bloom.filter.enabled#{self._lookup_key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.page.row.count.limit": 2000,
        }
        df.sortWithinPartitions(self._lookup_key).write.options(
            **index_options
        ).parquet(path)

    def _combine(self, part_dfs: list[DataFrame]) -> DataFrame:
        if len(part_dfs) == 1:
            return part_dfs[0]
        union_df = union_all(
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        )
        if self._totals:
            values = F.struct(
                *(agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
            )
        else:
            values = F.max_by(F.struct(*union_df.drop(*self.keys).columns), "_part")
        combined_df = union_df.groupBy(*self.keys).agg(values.alias("_values"))
        return combined_df.select(*self.keys, "_values.*").select(*part_dfs[0].columns)
