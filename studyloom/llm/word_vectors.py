"""Word vectors trained by random indexing (Kanerva et al., 2000) and pooled into document vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.
Partial sums can be merged across tasks, so training takes a single pass.

Words are hashed into a fixed-size table, which bounds the broadcast size for any vocabulary. Word
shapes (``Aa,`` for ``Well,``) are indexed the same way, so out-of-vocabulary words also get a
useful representation.
"""

import re
import zlib
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studyloom.llm.batches import (
    Batches,
    as_list,
    split_batches,
    flatten,
    map_batches,
    lengths_to_offsets,
    split_words,
    unflatten,
)
from studyloom.llm.columns import sanitized_text

DIMENSIONS = 32
# Pooled vectors per document: words and shapes, each over all positions and over repeated bigrams.
N_POOLS = 4

_WORD_ROWS, _SHAPE_ROWS = 1 << 14, 1 << 10
_N_ROWS = _WORD_ROWS + _SHAPE_ROWS
_INDEX_SIGNS = (1, 1, -1, -1)
_SEED = 0


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per word or shape hash bucket."""

    vectors: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return ``N_POOLS`` pooled vectors per text, all zero if the text has no words.

        For both words and shapes, these are the mean vector and the contribution to that mean from
        words that complete a bigram seen earlier in the text.
        """
        rows, word_ids, offsets = _lookup_table_rows(texts)
        bigrams = word_ids.astype(np.int64) << 32 | np.roll(word_ids, 1)
        pooled = np.zeros((len(texts), N_POOLS, DIMENSIONS), np.float32)
        for sums, (start, end) in zip(pooled, pairwise(offsets.tolist())):
            _, first_occurrences = np.unique(
                bigrams[start + 1 : end], return_index=True
            )
            repeats = np.delete(rows[:, start + 1 : end], first_occurrences, axis=1)
            sums[:] = [
                self._total(pool_rows) for pool_rows in (*rows[:, start:end], *repeats)
            ]
            sums /= max(end - start, 1)
        return pooled

    def _total(self, rows: np.ndarray) -> np.ndarray:
        if len(rows) > _N_ROWS:
            return np.bincount(rows, minlength=_N_ROWS) @ self.vectors
        return np.ones(len(rows), np.float32) @ self.vectors.take(rows, axis=0)


def train_word_vectors(docs: DataFrame) -> WordVectors:
    """Train word vectors by summing the index vectors of each word's previous and next word."""

    def sum_contexts(batches: Batches) -> Batches:
        sums = np.zeros(_N_ROWS * DIMENSIONS, np.int64)
        for chunk in split_batches(batches):
            rows, _, offsets = _lookup_table_rows(chunk["text"])
            bigram_ends = np.delete(np.arange(rows.shape[1] + 1), offsets)
            left_rows = rows[:, bigram_ends - 1].ravel()
            right_rows = rows[:, bigram_ends].ravel()
            for word, neighbour in ((left_rows, right_rows), (right_rows, left_rows)):
                for positions, sign in zip(_build_index_positions(), _INDEX_SIGNS):
                    np.add.at(sums, word * DIMENSIONS + positions.take(neighbour), sign)
        sums = sums.reshape(_N_ROWS, DIMENSIONS)
        seen_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([seen_rows, *sums[seen_rows].T], ["row", *dimension_cols])

    dimension_cols = [f"dimension_{dim}" for dim in range(DIMENSIONS)]
    schema = ", ".join(f"{name} long" for name in ["row", *dimension_cols])
    partial_sums = map_batches(
        docs.select(sanitized_text().alias("text")), sum_contexts, schema
    )
    seen_rows, *totals = (
        partial_sums.groupBy("row").sum(*dimension_cols).toArrow().columns
    )
    contexts, index_vectors = np.zeros((2, _N_ROWS, DIMENSIONS))
    contexts[seen_rows.to_numpy()] = np.column_stack(totals)
    index_vectors[np.arange(_N_ROWS), _build_index_positions()] = np.array(
        _INDEX_SIGNS
    )[:, None]
    # Add each word's own index vector to distinguish words that share the same contexts.
    return WordVectors(
        _l2_normalize(_l2_normalize(contexts) + _l2_normalize(index_vectors)).astype(
            np.float32
        )
    )


@cache
def _build_index_positions() -> np.ndarray:
    """Return the position of each ``_INDEX_SIGNS`` entry in every table row's index vector."""
    shuffled = np.random.RandomState(_SEED).rand(_N_ROWS, DIMENSIONS).argsort(axis=1)
    return shuffled[:, : len(_INDEX_SIGNS)].T.copy()


@cache
def _build_byte_shape_table() -> np.ndarray:
    shapes = bytes(range(256))
    for pattern, shape in (
        (rb"[a-z\x80-\xff]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        shapes = re.sub(pattern, shape, shapes)
    return np.frombuffer(shapes, np.uint8)


def _lookup_table_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the table rows for all words and their shapes, the word ids, and the text offsets."""
    vocabulary, word_ids, offsets = split_words(texts)
    data, word_offsets = flatten(vocabulary)
    char_classes = _build_byte_shape_table().take(data)
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[word_offsets[:-1]] = True
    shape_offsets = lengths_to_offsets(is_run_start)[word_offsets]
    shapes = unflatten(char_classes[is_run_start], shape_offsets).dictionary_encode()
    word_rows = _hashes(vocabulary) % _WORD_ROWS
    shape_rows = (_WORD_ROWS + _hashes(shapes.dictionary) % _SHAPE_ROWS)[
        shapes.indices.to_numpy()
    ]
    return (
        np.stack([word_rows.take(word_ids), shape_rows.take(word_ids)]),
        word_ids,
        offsets,
    )


def _hashes(texts: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, as_list(texts.cast(pa.binary()))), np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
