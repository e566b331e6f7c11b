"""Streaming deduplication by key, with no limit on how late a duplicate can arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key per batch, with ``is_new`` true in its first batch.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them before the shuffle. Spark evaluates a subquery once per batch, so a random ID
    generated in one identifies the batch without relying on the clock. A retried batch starts
    from the previous state, so it flags the same keys as new.
    """
    random_id = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    batch_tag_df = stream_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.xxhash64(random_id)
    )
    is_new = F.min("_batch") == F.max("_batch")
    tagged_df = stream_df.withColumn("_batch", batch_tag_df.scalar())
    return tagged_df.groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
