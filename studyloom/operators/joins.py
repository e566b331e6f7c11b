"""Join helpers for null-safe keys, column name collisions and skew-tolerant lookups."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.columns import all_of
from studyloom.operators.skew import SkewedKeys

# A Bloom filter has at most this many 64-bit words, which bounds its broadcast size.
_BLOOM_WORDS = 1 << 21
_TILE_LEVELS = 256


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match, as in ``groupBy``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate; for a plain scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table of any size.

    A small enough lookup is broadcast. Otherwise rows with skewed keys are salted across all
    shuffle partitions, and only those keys' lookup rows are replicated for each salt. Without
    skewed keys this is a plain join, whose partitioning later steps can reuse.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The salt depends on all columns of ``df``,
    so select the needed ones first. Pass ``heavy`` to reuse skew detection across steps, or to
    detect skewed keys on a DataFrame that is cheaper to compute than ``df``.
    """
    keys = list(keys)
    heavy = SkewedKeys(df, keys) if heavy is None else heavy
    if can_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif not df.isStreaming and heavy:
        df = heavy.salted(df)
        lookup = heavy.with_every_salt(lookup)
        keys.append("_salt")
    if null_matches:
        return join_null_safe(df, lookup, keys, how).drop("_salt")
    return df.join(lookup, keys, how).drop("_salt")


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Use a Bloom filter to drop most rows whose key is not in ``lookup``, without shuffling them.

    Matching rows are never dropped, but false positives remain, so follow with an exact step.
    ``how="anti"`` returns the dropped rows instead. Key types must match on both sides. Each key
    sets three bits in one word of the filter, which saturates and passes nearly every row beyond
    some hundred million keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(seed))
        )
        for seed in range(3)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def add_subject_columns(
    records: DataFrame,
    subjects: DataFrame,
    *columns: Column | str,
    how: str = "left",
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Add columns or expressions from a one-row-per-subject table. Null ids never match.

    Uses a hash join to avoid sorting ``records``. If ``subjects`` is too large to broadcast, a
    shuffle hash join lets each task hold only its own partition of it.
    """
    lookup = subjects.select("usubjid", *columns)
    if not can_broadcast(lookup):
        lookup = lookup.hint("shuffle_hash")
    return lookup_join(records, lookup, ["usubjid"], how, heavy=heavy)


def expand_grid(
    df: DataFrame, levels: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Cross join ``df`` with ``levels`` within each group of ``keys``, using null-safe equality.

    Use for results that must include empty cells. Large sets of levels are hashed into buckets
    joined in separate tasks, so the cost scales with the output and neither side has to be small.
    """
    max_levels = levels.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    n_buckets = math.ceil(max_levels / _TILE_LEVELS)
    bucketed_levels = levels.withColumn(
        "_tile", F.pmod(F.hash(*levels.columns), F.lit(n_buckets))
    )
    df = df.withColumn("_tile", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    return lookup_join(
        df, bucketed_levels, [*keys, "_tile"], "inner", null_matches=True
    ).drop("_tile")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: Sequence[str] = ("_x", "_y"),
) -> DataFrame:
    """Left join two DataFrames, adding ``suffixes`` to non-key columns present on both sides."""
    shared_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: f"{name}{suffix}" for name in shared_cols})
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    return lookup_join(left, right, keys)
