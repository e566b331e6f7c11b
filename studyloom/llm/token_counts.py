"""Compute exact token counts per document without materialising token ids.

A tokenizer first splits text into pre-tokens (roughly words), then splits each pre-token into
subword pieces independently. Pieces are therefore counted once per distinct pre-token in the
corpus, and a document's token count is the sum of those counts weighted by pre-token frequency.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    Batches,
    as_list,
    make_chunked_udf,
    split_batches,
    map_batches,
)
from studyloom.llm.columns import sanitized_text
from studyloom.llm.tokenizer import SegmentTokenizer
from studyloom.sources.scratch import materialise_to_parquet

# Rows with the same keys are duplicates. Unlike row numbers, the keys are stable across retries.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_BROADCAST_BYTES_PER_PRE_TOKEN = 64
# Frequencies are binned on a log2 scale, so 64-bit counts need at most 64 times this many bins.
_BINS_PER_DOUBLING = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, n_broadcast: int = 400_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, using a ``tokenizers`` file.

    No special tokens are added; any that appear in the text count as one token each. Null and empty
    texts count as 0, and long texts are not truncated. Every input row yields one output row,
    including duplicate rows and rows with null or duplicate ids. Other columns are ignored, and an
    empty input returns no rows.

    Up to ``n_broadcast`` of the most frequent short pre-tokens use a broadcast join and are
    aggregated before any shuffle. The rest use a shuffle join, so the setting only affects
    performance.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        SegmentTokenizer.from_file(tokenizer_path)
    )
    texts = docs.select(sanitized_text().alias("text"), F.col("doc_id").cast("long"))
    piece_counts = materialise_to_parquet(
        _count_pieces(texts, tokenizer), "piece-counts"
    )
    candidates = piece_counts.filter(
        F.octet_length("pre_token") <= _BROADCAST_BYTES_PER_PRE_TOKEN
    )
    frequent_pre_tokens = select_most_frequent(candidates, n_broadcast).drop(
        "occurrences"
    )
    is_rare = F.isnull("n_pieces") & F.isnotnull("pre_token")
    partial_sums = (
        _pre_token_frequencies(texts, tokenizer)
        .join(F.broadcast(frequent_pre_tokens), "pre_token", "left")
        .groupBy(*_DOCUMENT_KEYS, F.when(is_rare, F.col("pre_token")).alias("rare"))
        .agg(
            F.sum(F.col("frequency") * F.coalesce("n_pieces", F.lit(1))).alias(
                "amount"
            ),
            F.count("n_bytes").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    # Already resolved sums have a null join key and never match. Salt them to avoid skew.
    salt = F.when(F.isnull("rare"), F.hash(*_DOCUMENT_KEYS)).otherwise(F.hash("rare"))
    join_condition = (F.col("rare") == F.col("pre_token")) & (
        salt == F.hash("pre_token")
    )
    totals = (
        partial_sums.join(piece_counts, join_condition, "left")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.sum(F.col("amount") * F.coalesce("n_pieces", F.lit(1))).alias("amount"),
            F.sum("n_copies").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    counts = totals.withColumn("n_tokens", F.expr("amount div n_copies"))
    return _repeat_rows(counts, "n_copies").select("doc_id", "n_bytes", "n_tokens")


def select_most_frequent(pre_tokens: DataFrame, limit: int) -> DataFrame:
    """Return the top rows by ``occurrences``: close to ``limit`` rows, but never more.

    Ties are broken by hash. The cutoff comes from a bounded-size histogram, because an exact top-k
    would send ``limit`` rows from every partition to a single task.
    """
    tie_break = F.pmod(F.xxhash64("pre_token"), F.lit(1 << 20)) / (1 << 20)
    frequency_bin = F.floor(
        F.log2(F.col("occurrences") + tie_break) * _BINS_PER_DOUBLING
    )
    histogram = dict(pre_tokens.groupBy(frequency_bin).count().collect())
    bins = sorted(histogram, reverse=True)
    running_totals = accumulate(histogram[bin_id] for bin_id in bins)
    cutoff_bin = next(
        (bin_id for bin_id, total in zip(bins, running_totals) if total > limit), -1
    )
    return pre_tokens.filter(frequency_bin > cutoff_bin)


def _count_pieces(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return ``occurrences`` and ``n_pieces`` for each distinct ``pre_token``."""

    def count_occurrences(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            pre_tokens, indices, _ = tokenizer.value.pre_tokenize(chunk["text"])
            yield pa.record_batch(
                {"pre_token": pre_tokens, "occurrences": np.bincount(indices)}
            )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(map(tokenizer.value.n_pieces, as_list(pre_tokens)), pa.int32())

    count_pieces_udf = make_chunked_udf(texts.sparkSession, count_pieces, "int")
    return (
        map_batches(
            texts.select("text"),
            count_occurrences,
            "pre_token string, occurrences long",
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("n_pieces", count_pieces_udf("pre_token"))
    )


def _pre_token_frequencies(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Count each distinct pre-token per document, adding one ``n_bytes``-only row per document."""

    def count_frequencies(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            pre_tokens, indices, offsets = tokenizer.value.pre_tokenize(chunk["text"])
            row_keys = np.arange(chunk.num_rows) * (len(pre_tokens) + 1)
            keys = np.concatenate(
                [row_keys, row_keys.repeat(np.diff(offsets)) + indices + 1]
            )
            keys, frequency = np.unique(keys, return_counts=True)
            row_indices, slots = np.divmod(keys, len(pre_tokens) + 1)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in _DOCUMENT_KEYS},
                    "n_bytes": chunk["n_bytes"].take(
                        pa.array(row_indices, mask=slots > 0)
                    ),
                    "pre_token": pre_tokens.take(pa.array(slots - 1, mask=slots == 0)),
                    "frequency": frequency * (slots > 0),
                }
            )

    with_metadata = texts.withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )
    schema = (
        "doc_id long, text_hash long, n_bytes long, pre_token string, frequency long"
    )
    return map_batches(with_metadata, count_frequencies, schema)


def _repeat_rows(df: DataFrame, count_col: str, block_size: int = 1 << 16) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two steps to keep arrays small."""
    block_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(block_size)))
    block_end = F.least(F.col("first_copy") + block_size - 1, count_col)
    blocks = df.withColumn("first_copy", block_start)
    return blocks.withColumn("copy", F.explode(F.sequence("first_copy", block_end)))
