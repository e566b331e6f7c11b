"""Build and sample from the lattice of all SentencePiece segmentations of a text.

Nodes are byte boundaries, and each matching piece is an edge. Forward filtering sums the weights of
all paths into each node. Backward sampling then starts at the end and picks each edge in proportion
to its contribution to that sum, which samples paths from the exact distribution (Kudo, "Subword
Regularization", 2018).

No edge spans a byte pair that is absent from every piece, so the lattice splits into independent
segments, roughly words. Each distinct segment is filtered once, and sampling is vectorised over all
occurrences. Segments longer than 1,024 characters are split further to bound task memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from studyloom.llm.batches import (
    CHUNK_BYTES,
    as_list,
    iter_block_ranges,
    flatten,
    lengths_to_offsets,
    unflatten,
)

_SPACE_MARK = "\u2581"
_MAX_SEGMENT_LENGTH = 1024
# A typical chunk of texts fits in one block, while a very long text spans several.
_BLOCK_BYTES = CHUNK_BYTES * 5 // 4


class _Edges(NamedTuple):
    """Each node's incoming edges, stored contiguously from offset ``first``, longest first.

    ``limit`` is the cumulative probability: a uniform draw selects the first edge that exceeds it.
    """

    first: np.ndarray
    limit: np.ndarray
    piece: np.ndarray
    length: np.ndarray


class PieceModel:
    """A broadcastable SentencePiece vocabulary with byte fallback.

    Texts are not normalised, and out-of-vocabulary characters, including a literal whitespace
    marker, are encoded as bytes. The encode/decode round trip is therefore lossless.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(processor.is_byte(self._byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode without loss"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]
        raw_pieces = zip(normal_ids, processor.id_to_piece(normal_ids))
        pieces = {
            id_: piece.replace(_SPACE_MARK, " ").encode() for id_, piece in raw_pieces
        }
        id_to_bytes = pieces | {
            int(id_): bytes([byte]) for byte, id_ in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in ids], pa.binary()
        )
        self._prefix = (
            b" " if processor.encode("a", out_type=str)[0][0] == _SPACE_MARK else b""
        )
        self.log_probabilities = _log_probabilities(processor, normal_ids)
        self._trie = _SuffixTrie(pieces)
        self._is_joined = np.zeros((256, 256), bool)
        self._is_joined[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces.values() for pair in pairwise(piece)}:
            self._is_joined[pair] = True

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample token ids for each text, weighting segmentations by ``probability ** alpha``.

        Each draw depends only on the text's seed and the byte position, never on other texts.
        """
        texts = texts.cast(pa.binary())
        prefixes = pc.if_else(pc.equal(texts, b""), b"", self._prefix)
        data, offsets = flatten(pc.binary_join_element_wise(prefixes, texts, b""))
        boundaries = self._cuts(data, offsets)

        # Store each sampled piece id at the position of its last byte.
        sampled_ids = np.full(len(data), -1, np.int32)
        for first, end in iter_block_ranges(boundaries, _BLOCK_BYTES):
            block_bounds = boundaries[first : end + 1]
            segments = unflatten(data, block_bounds).dictionary_encode()
            distinct_data, distinct_offsets = flatten(segments.dictionary)
            edges = self._filter_forward(distinct_data, distinct_offsets, alpha)
            starts, positions = block_bounds[:-1], block_bounds[1:] - 1
            row = offsets.searchsorted(starts, "right") - 1
            counter_base = seeds.view(np.int64)[row] - offsets[row]
            node_offset = distinct_offsets[segments.indices.to_numpy()] - starts
            while len(positions):
                edge = _sample_edge(
                    edges,
                    positions + node_offset,
                    _splitmix64_uniform(counter_base + positions),
                )
                sampled_ids[positions] = edges.piece[edge]
                positions = positions - edges.length[edge]
                active = np.flatnonzero(positions >= starts)
                starts, positions, counter_base, node_offset = (
                    values.take(active)
                    for values in (starts, positions, counter_base, node_offset)
                )
        piece_ends = np.flatnonzero(sampled_ids >= 0)
        return pa.ListArray.from_arrays(
            np.int32(piece_ends.searchsorted(offsets)), sampled_ids[piece_ends]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to text, skipping control ids and replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = flatten(self._spellings.take(ids.flatten()).fill_null(b""))
        raw_texts = unflatten(
            data, byte_offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        texts = (text.removeprefix(self._prefix) for text in as_list(raw_texts))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each segment, followed by the end offset of the last one."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for segment in np.flatnonzero(np.diff(boundaries) > _MAX_SEGMENT_LENGTH):
            start, end = boundaries[segment : segment + 2]
            char_starts = start + np.flatnonzero(_is_utf8_start_byte(data[start:end]))
            is_boundary[char_starts[::_MAX_SEGMENT_LENGTH]] = True
        return np.flatnonzero(is_boundary)

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> _Edges:
        """Return the incoming edges and cumulative probabilities for the node after each byte."""
        depth = np.arange(len(data)) - offsets[:-1].repeat(np.diff(offsets))
        # Sort nodes by depth so that each step of the recurrence works on a contiguous slice.
        positions = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        matches = list(self._matches(data, positions, depth[positions]))
        n_edges = np.zeros(len(data), np.int32)
        for node, _, _ in matches:
            n_edges[node] += 1
        edge_offsets = lengths_to_offsets(n_edges)
        piece, length = np.empty((2, edge_offsets[-1]), np.int32)
        write_cursor = edge_offsets[1:].copy()
        for node, ids, n_bytes in matches:
            write_cursor[node] = edge = write_cursor[node] - 1
            piece[edge], length[edge] = ids, n_bytes

        target = positions.repeat(n_edges)
        source = np.where(length > depth[target], -1, target - length)
        log_weight = alpha * self.log_probabilities[piece]
        log_forward = np.zeros(
            len(data) + 1
        )  # The last entry is a sentinel for segment starts.
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            edge_slice = slice(edge_offsets[low], edge_offsets[high])
            log_weight[edge_slice] += log_forward[source[edge_slice]]
            log_forward[positions[low:high]] = np.logaddexp.reduceat(
                log_weight[edge_slice], edge_offsets[low:high] - edge_slice.start
            )

        cdf = np.exp(log_weight - log_forward[target])
        node = np.arange(len(data))
        for rank in range(1, n_edges.max()):
            node = node[n_edges[node] > rank]
            cdf[edge_offsets[node] + rank] += cdf[edge_offsets[node] + rank - 1]
        cdf[edge_offsets[1:] - 1] = np.inf
        first_edge_by_position = np.empty(len(data), np.int64)
        first_edge_by_position[positions] = edge_offsets[:-1]
        return _Edges(first_edge_by_position, cdf, piece, length)

    def _matches(
        self, data: np.ndarray, positions: np.ndarray, depth: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (end nodes, piece ids, byte length) for the matching pieces, shortest first.

        A byte fallback edge is added wherever no single-character piece ends. Fallback edges inside
        a character that has its own piece are dead ends, so they are never sampled.
        """
        trie_matches = list(self._trie.matches(data, positions, depth))
        char_index = np.cumsum(_is_utf8_start_byte(data), dtype=np.int32)
        needs_fallback = np.ones(len(data), bool)
        for node, _, n_bytes in trie_matches[:4]:
            last = positions[node]
            needs_fallback[node[char_index[last] == char_index[last - n_bytes + 1]]] = (
                False
            )
        node = np.flatnonzero(needs_fallback)
        yield node, self._byte_ids[data[positions[node]]], 1
        yield from trie_matches


class _SuffixTrie:
    """A trie of reversed pieces, stored as a state-by-byte transition table with root state 0."""

    def __init__(self, pieces: dict[int, bytes]):
        suffixes = {
            piece[start:]
            for piece in pieces.values()
            for start in range(len(piece) + 1)
        }
        internal = {suffix[1:] for suffix in suffixes}
        # Only internal states get their own row. Leaves share the last, which has no transitions.
        states = {
            suffix: n
            for n, suffix in enumerate(sorted(internal) + sorted(suffixes - internal))
        }
        self._n_rows = len(internal) + 1
        transitions = [
            (states[text[1:]] * 256 + text[0], n) for text, n in states.items() if text
        ]
        self._steps = np.array(transitions, np.int32).T
        self._piece_ids = np.full(len(states), -1, np.int32)
        self._piece_ids[[states[piece] for piece in pieces.values()]] = list(pieces)

    @cached_property
    def _next_state(self) -> np.ndarray:
        """The dense transition table, built lazily as it is much larger than its sparse form."""
        table = np.zeros(self._n_rows * 256, np.min_scalar_type(len(self._piece_ids)))
        table[self._steps[0]] = self._steps[1]
        return table

    def matches(
        self, data: np.ndarray, positions: np.ndarray, depth: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (end nodes, piece ids, byte length) for each match length, starting from 1."""
        node = np.arange(len(positions))
        state = np.zeros(len(positions), np.int32)
        n_bytes = 0
        while len(node):
            row = np.minimum(state, self._n_rows - 1, dtype=np.int64)
            state = self._next_state.take(
                row * 256 + data.take(positions.take(node) - n_bytes)
            )
            n_bytes += 1
            ids = self._piece_ids.take(state)
            matched = np.flatnonzero(ids >= 0)
            yield node.take(matched), ids.take(matched), n_bytes
            active = np.flatnonzero((state > 0) & (depth.take(node) >= n_bytes))
            node = node.take(active)
            state = state.take(active)


def _log_probabilities(
    processor: SentencePieceProcessor, normal_ids: list[int]
) -> np.ndarray:
    """Return piece log-probabilities from unigram scores, or from BPE merge ranks by Zipf's law."""
    scores = np.array(processor.get_score(normal_ids))
    if np.all(scores == scores.round()):
        frequencies = 1 / np.arange(1, len(normal_ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    log_probs = np.full(processor.get_piece_size(), scores.min())
    log_probs[normal_ids] = scores
    return log_probs


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _sample_edge(edges: _Edges, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
    edge = edges.first.take(node)
    active = np.flatnonzero(draw >= edges.limit.take(edge))
    while len(active):
        edge[active] = next_edge = edge.take(active) + 1
        active = active[draw.take(active) >= edges.limit.take(next_edge)]
    return edge


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each counter using SplitMix64."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ bits >> 31) >> 11).view(np.int64) * 2.0**-53
