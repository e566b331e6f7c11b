"""Near-duplicate detection using SimHash and an exact search over vantage-point trees.

The upper levels of each tree are fitted on a sample and partition the distinct fingerprints into
shards. Each fingerprint has one primary shard and is replicated to any others that its search
radius overlaps. Each task builds the rest of the tree for its shard and compares only fingerprints
that share a leaf. Tasks emit only enough edges to preserve connectivity, rather than every matching
pair, so large groups of duplicates stay cheap.
"""

import math
import re
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from studyloom.llm.batches import Batches, as_list, make_chunked_udf, map_batches
from studyloom.llm.columns import nest_documents, sanitized_text
from studyloom.llm.union_find import UnionFind
from studyloom.llm.vantage_trees import VantageTree, View, build_forest_views
from studyloom.operators.clustering import connected_components
from studyloom.operators.joins import lookup_join
from studyloom.sources.scratch import materialise_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
# Long texts are processed in chunks that end on word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")
# Each level of sharding adds replicas, so beyond this many per tree the shards grow instead. This
# also caps the sample used to fit the upper levels at about a million fingerprints.
_MAX_SHARDS = 1 << 14
_SAMPLE_PER_SHARD = 64
_LEAF_SIZE = 128
_ROWS_PER_COMPARISON = 4096
_EDGE_SCHEMA = "high long, low long"


def simhash(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in as_list(texts.cast(pa.binary()))
        ]
        return pa.array(np.frombuffer(b"".join(values), "<i8"))

    return make_chunked_udf(spark, compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    lowest ``doc_id`` in the connected component, or null if all its ids are null. Null and empty
    texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Rows that
    share an id are matched only on their texts, and duplicate rows are all returned. Other columns
    are ignored, and empty input returns no rows.
    """
    grouped = _assign_components(docs, shingle_words, max_distance)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text.
    """
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(_build_join_key("doc_id", "text_hash").alias("identity"))
    )
    deduplicated = nest_documents(
        docs, identity=_build_join_key(*_document_key_columns())
    ).dropDuplicates(["identity"])
    return deduplicated.join(canonical_keys, "identity", "semi").select("row.*")


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_trees: int = 3,
    rows_per_task: int = 1 << 16,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``component``, the lowest fingerprint connected to it.

    The lowest fingerprint of each component is omitted. Input ``fingerprint`` values must be
    distinct. ``n_trees`` and ``rows_per_task`` (the shard size) affect only work distribution.
    """
    fingerprints = fingerprints.select("fingerprint")
    views = build_forest_views(n_trees, max_distance)

    def search_shards(batches: Batches) -> Batches:
        for (tree_id, _), primaries, replicas in _iter_shard_blocks(
            batches, 16 * rows_per_task
        ):
            yield _find_neighbor_edges(
                primaries, replicas, views[tree_id], max_distance
            )

    sharded = _assign_shards(fingerprints, views, max_distance, rows_per_task)
    by_shard = sharded.repartition("tree", "shard").sortWithinPartitions(
        "tree", "shard", "visits"
    )
    edges = materialise_to_parquet(
        map_batches(by_shard, search_shards, _EDGE_SCHEMA), "shard-links"
    )
    # Merge blocks of edges in memory so that connected_components needs few iterations, if any.
    n_blocks = max(1, math.ceil(edges.count() / (16 * rows_per_task)))
    blocks = edges.groupBy(F.pmod(F.xxhash64("high"), F.lit(n_blocks)))
    components = connected_components(
        blocks.applyInArrow(_compress_edges, _EDGE_SCHEMA)
    )
    return components.withColumnRenamed("node", "fingerprint")


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long"), F.xxhash64(sanitized_text())


def _build_join_key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """Build a non-null string join key. Spark would cast a struct key and reshuffle the texts."""
    return F.concat_ws(" ", doc_id, text_hash)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(docs.sparkSession, sanitized_text(), shingle_words)
    df = docs.select(*_document_key_columns(), fingerprint).toDF(
        "doc_id", "text_hash", "fingerprint"
    )
    df = materialise_to_parquet(df, "fingerprints")
    distinct = materialise_to_parquet(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct"
    )
    members = distinct.join(
        find_fingerprint_components(distinct, max_distance), "fingerprint", "left"
    )
    component = F.coalesce("component", "fingerprint")
    members = materialise_to_parquet(
        members.withColumn("component", component), "members"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    assignments = lookup_join(
        members.drop("first"), component_ids, ["component"], "inner"
    )
    return lookup_join(df, assignments, ["fingerprint"], "inner")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _assign_shards(
    fingerprints: DataFrame, views: list[View], max_distance: int, shard_size: int
) -> DataFrame:
    """Emit each fingerprint once per assigned ``tree`` and ``shard``; ``visits`` marks replicas."""
    shard_size = max(shard_size, fingerprints.count() / _MAX_SHARDS)
    leaf_size = min(_SAMPLE_PER_SHARD, math.ceil(shard_size / 8))
    sample = _to_uint64(
        fingerprints.sample(leaf_size / shard_size, seed=0).toArrow()["fingerprint"]
    )
    trees = fingerprints.sparkSession.sparkContext.broadcast(
        [VantageTree(sample, view, max_distance, leaf_size) for view in views]
    )

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            for tree_id, tree in enumerate(trees.value):
                leaf_hits = list(
                    tree.search(_to_uint64(batch["fingerprint"]), as_residents=True)
                )
                index_groups = [
                    indices for _, *leaf_groups in leaf_hits for indices in leaf_groups
                ]
                sizes = list(map(len, index_groups))
                yield pa.record_batch(
                    {
                        "tree": np.full(sum(sizes), tree_id),
                        "shard": np.repeat(
                            [leaf for leaf, _, _ in leaf_hits], 2
                        ).repeat(sizes),
                        "visits": np.tile([0, 1], len(leaf_hits)).repeat(sizes),
                        "fingerprint": batch["fingerprint"].take(
                            np.concatenate(index_groups)
                        ),
                    }
                )

    return map_batches(
        fingerprints,
        route_to_shards,
        "tree long, shard long, visits long, fingerprint long",
    )


def _iter_shard_blocks(
    batches: Batches, block_size: int
) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
    """Yield each shard's primary fingerprints with about ``block_size`` replicas at a time.

    Input rows must be sorted by shard, primaries first.
    """
    shard, primaries, replicas = None, [], []

    def emit_block():
        if primaries:
            yield shard, np.concatenate(primaries), np.concatenate(
                [primaries[0][:0], *replicas]
            )

    for batch in batches:
        keys = np.stack(
            [batch[name].to_numpy() for name in ("tree", "shard", "visits")]
        )
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        for start, end in pairwise([*run_starts, batch.num_rows]):
            tree_id, leaf, is_replica = keys[:, start].tolist()
            if (tree_id, leaf) != shard:
                yield from emit_block()
                shard, primaries, replicas = (tree_id, leaf), [], []
            elif sum(map(len, replicas)) >= max(block_size, sum(map(len, primaries))):
                yield from emit_block()
                replicas = []
            (replicas if is_replica else primaries).append(
                _to_uint64(batch["fingerprint"][start:end])
            )
    yield from emit_block()


def _find_neighbor_edges(
    primaries: np.ndarray, replicas: np.ndarray, view: View, max_distance: int
) -> pa.RecordBatch:
    """Find edges that connect each primary to all primaries and replicas within ``max_distance``."""
    tree = VantageTree(primaries, view, max_distance, _LEAF_SIZE)
    points = np.concatenate([primaries, replicas])
    union_find = UnionFind(len(points))
    leaf_members = {}

    def merge_neighbors(query_indices: np.ndarray, leaf: int) -> None:
        for start in range(0, len(query_indices), _ROWS_PER_COMPARISON):
            chunk = query_indices[start : start + _ROWS_PER_COMPARISON]
            distances = np.bitwise_count(
                points[chunk, None] ^ points[leaf_members[leaf]]
            )
            query_pos, member_pos = np.nonzero(distances <= max_distance)
            union_find.unite(chunk[query_pos], leaf_members[leaf][member_pos])

    for leaf, member_indices, boundary_indices in tree.search(
        primaries, as_residents=True
    ):
        leaf_members[leaf] = member_indices
        merge_neighbors(np.concatenate([member_indices, boundary_indices]), leaf)
    for leaf, _, replica_indices in tree.search(replicas, as_residents=False):
        merge_neighbors(replica_indices + len(primaries), leaf)
    return _groups_to_edges(points, union_find)


def _compress_edges(links: pa.Table) -> pa.Table:
    """Return a direct edge from each fingerprint to the lowest one reachable through ``links``."""
    endpoints = np.stack([links["high"].to_numpy(), links["low"].to_numpy()])
    points, indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(points))
    union_find.unite(*indices.reshape(2, -1))
    return pa.Table.from_batches([_groups_to_edges(points, union_find)])


def _groups_to_edges(points: np.ndarray, union_find: UnionFind) -> pa.RecordBatch:
    endpoints = points.view(np.int64)[np.stack(union_find.links())]
    return pa.record_batch(
        {"high": endpoints.max(axis=0), "low": endpoints.min(axis=0)}
    )


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(fingerprints, np.int64).view(np.uint64)
