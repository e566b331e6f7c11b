"""Skewed key detection and salting."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from studyloom.functions.columns import quoted
from studyloom.session import shuffle_partitions

# Session config for the maximum number of rows per key that a single task should process.
GROUP_ROWS_SETTING = "spark.studyloom.maxGroupRowsPerTask"
_DEFAULT_GROUP_ROWS = "10000"
# Session config for the number of rows, across all keys, that a task aggregates in memory.
TASK_ROWS_SETTING = "spark.studyloom.rowsPerTask"
_DEFAULT_TASK_ROWS = "500000"

# The 1,000 most frequent keys include every key with at least 0.1% of the rows. Milder skew is
# left to adaptive query execution (AQE).
_MAX_COLLECTED_KEYS = 1000
# Expected number of sampled rows for a key at the skew threshold; sets the sampling fraction.
_SAMPLED_ROWS = 100

_EXACT_TYPES = (StringType, IntegralType, DateType, TimestampNTZType)


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_ROWS_SETTING, _DEFAULT_GROUP_ROWS))


class SkewedKeys:
    """Keys in ``df`` whose row count exceeds ``max_group_rows``. Falsy if there are none.

    Keys are detected lazily from a sample of the key columns and cached, so an instance can be
    reused across steps. Sampling affects only partitioning, never results. Keys are identified by
    hash, which handles both null and composite keys.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = list(keys)

    def __bool__(self) -> bool:
        return bool(self._hashes)

    @property
    def may_be_more(self) -> bool:
        """Whether the collection limit was reached, so the list of skewed keys may be truncated."""
        return len(self._hashes) == _MAX_COLLECTED_KEYS

    @property
    def is_heavy(self) -> Column:
        """Non-null predicate for rows with a skewed key, valid on any table with the key columns."""
        return self._key_hash.isin(self._hashes)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add ``_salt`` to distribute skewed keys across all shuffle partitions. Other keys get 0.

        Unlike a random salt, it is deterministic across task retries. The hash includes the input
        partition ID so that exact duplicate rows are distributed too.
        """
        hash_columns = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        )
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *map(quoted, hash_columns)), self._n_salts
        )
        return df.withColumn("_salt", F.when(self.is_heavy, salt).otherwise(0))

    def with_every_salt(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row for every possible ``_salt`` value of its key."""
        max_salt = F.when(self.is_heavy, self._n_salts - 1).otherwise(0)
        return lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def in_bounded_tasks(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition ``df`` based on the estimated row count of the sampled table.

        AQE coalesces partitions by compressed size, which is far below the memory a hash table or
        sort needs. The partition count is therefore left to AQE only if one task per core is enough.
        """
        spark = df.sparkSession
        if self._n_tasks <= min(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        ):
            return df.repartition(*by)
        return df.repartition(self._n_tasks, *by)

    @property
    def _n_tasks(self) -> int:
        rows_per_task = int(
            self._rows.sparkSession.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS)
        )
        return math.ceil(self._estimated_rows.get(None, 0) / rows_per_task)

    @property
    def _n_salts(self) -> int:
        return max(shuffle_partitions(self._rows.sparkSession), self._n_tasks)

    @property
    def _key_hash(self) -> Column:
        schema = self._rows.schema
        return F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in self._keys)
        )

    @property
    def _hashes(self) -> list[int]:
        return [key_hash for key_hash in self._estimated_rows if key_hash is not None]

    @cached_property
    def _estimated_rows(self) -> dict[int | None, float]:
        """Estimated row counts above the threshold, by key hash. ``None`` holds the table total."""
        threshold = max_group_rows(self._rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS / threshold)
        top_key_counts = (
            self._rows.select(self._key_hash.alias("key_hash"))
            .sample(fraction, seed=0)
            .rollup("key_hash")
            .count()
            .filter(F.col("count") > threshold * fraction)
            .orderBy(F.desc("count"))
            .take(_MAX_COLLECTED_KEYS + 1)
        )
        return {key_hash: count / fraction for key_hash, count in top_key_counts}
