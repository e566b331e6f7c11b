"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Placement follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Open
sequences are counted by remaining capacity (gap), and each piece is placed to minimise the sum of
squared counts. This keeps nearly every gap size available, so most sequences end up exactly full.

Pieces are placed longest first. The heuristic reserves gaps for pieces that never arrive, so pieces
in unfilled sequences are repacked. The final passes open a new sequence only when necessary.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    lengths_to_offsets,
    prepare_workers,
    unflatten,
)
from studyloom.llm.columns import unnest_documents, nest_documents, sanitized_text
from studyloom.llm.tokenizer import SegmentTokenizer
from studyloom.operators.ordering import sort_and_number
from studyloom.sources.scratch import materialise_to_parquet

SEQUENCE_CAPACITY = 2048


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize and split rows into ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids``.

    ``eos_id`` is appended to each document, so a null or empty text yields one piece of length 1.
    Documents longer than ``capacity`` are split into full pieces and a remainder. ``ids`` is a
    binary column of little-endian uint32 token ids. Duplicate rows and rows with null or duplicate
    ids each get their own pieces. Other columns are ignored, and empty input yields no pieces.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        SegmentTokenizer.from_file(tokenizer_path)
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            ids, offsets = tokenizer.value.encode(chunk["text"], eos_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row = np.arange(chunk.num_rows).repeat(n_pieces)
            piece = np.arange(len(row)) - lengths_to_offsets(n_pieces)[row]
            boundaries = np.append(offsets[row] + piece * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": np.diff(boundaries),
                    "ids": unflatten(ids, boundaries),
                }
            )

    texts = docs.select(sanitized_text().alias("text"), F.col("doc_id").cast("long"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_group: int = 50_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are contiguous within a sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise an
    error. Pieces are ranked by length and assigned round-robin to groups of at most
    ``pieces_per_group``, so all groups have the same length distribution. Groups are packed in
    parallel. Ties are broken by ``doc_id`` and ``piece``, so the layout is independent of
    partitioning. Duplicate rows are all packed. Existing columns with the two output names are
    overwritten; other columns pass through.
    """
    prepare_workers(pieces.sparkSession)
    # The surrogate keys are non-deterministic, so materialise them before use.
    keyed = materialise_to_parquet(
        nest_documents(pieces, key=F.monotonically_increasing_id()), "pieces"
    )
    lengths = keyed.select("key", "row.doc_id", "row.piece", "row.length")
    ranked = sort_and_number(
        lengths, [F.desc("length"), "doc_id", "piece", "key"], "rank"
    )
    n_groups = max(1, math.ceil(ranked.count() / pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        bin_ids, offsets = _pack_until_converged(group["length"].to_numpy(), capacity)
        sequence_ids = group["rank"].take(bin_ids)
        return pa.table(
            {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    groups = ranked.groupBy(F.col("rank") % n_groups)
    assignments = groups.applyInArrow(
        pack_group, "key long, sequence_id long, offset long"
    )
    return unnest_documents(keyed.join(assignments, "key"), "sequence_id", "offset")


def _pack_until_converged(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``pack_sum_of_squares``, repacking unfilled bins until the bin count stops decreasing."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    pending = np.arange(len(lengths))
    previous_n_bins = np.inf
    for open_eagerly in (True, False):
        while len(pending):
            new_bin_ids, new_offsets = pack_sum_of_squares(
                lengths[pending].tolist(), capacity, open_eagerly
            )
            if len(set(new_bin_ids)) >= previous_n_bins:
                break
            bin_ids[pending], offsets[pending] = pending[new_bin_ids], new_offsets
            pending = pending[
                np.bincount(new_bin_ids, lengths[pending])[new_bin_ids] < capacity
            ]
            previous_n_bins = len(np.unique(bin_ids[pending]))
    return bin_ids, offsets


def pack_sum_of_squares(
    lengths: list[int], capacity: int, open_eagerly: bool = True
) -> tuple[list[int], list[int]]:
    """Pack items in order and return each item's bin id and offset within that bin.

    A bin's id is the index of its first item. Ties are broken by tightest fit. If ``open_eagerly``
    is false, a new bin is opened only when an item fits no existing bin.
    """
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a bin is removed from or added to each gap size. Full bins
    # (gap 0) and unopened bins (gap ``capacity``) are not counted.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 0 if open_eagerly else np.finfo(float).max, 0
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {capacity}"
            )
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        gap = new_gap + length
        bin_id = item if gap == capacity else bins_by_gap[gap].pop()
        bins_by_gap[new_gap].append(bin_id)
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else np.inf
                add_cost[changed_gap] = 1 + 2 * count
        bin_ids.append(bin_id)
        offsets.append(capacity - gap)
    return bin_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids``/``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
