"""Tests for splitting documents into pieces and packing the pieces into sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from studyloom.llm.queries import WORD_VOCABULARY
from studyloom.llm.tokenizer import vocabulary_path
from studyloom.sources.lookups import create_literal_table
from tests.llm.brute_force import count_valid_sequences, library_ids
from tests.support import assert_same_rows, collect_sorted_rows


def test_each_bin_assignment_minimises_sum_of_squares():
    capacity, rng = 20, random.Random(0)
    lengths = [rng.randint(1, capacity) for _ in range(400)]

    def sum_squared_gap_counts(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for index, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 20))
    ):
        candidates = {
            bin_id: gap
            for bin_id, gap in {**gaps, index: capacity}.items()
            if gap >= length
        }
        best = min(
            (sum_squared_gap_counts({**gaps, bin_id: gap - length}), gap)
            for bin_id, gap in candidates.items()
        )
        assert candidates[assigned_bin] == best[1] == capacity - offset
        gaps[assigned_bin] = best[1] - length


@pytest.mark.parametrize("length", [0, 21, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        pack_sum_of_squares([length], 20)


def test_edge_case_documents_are_split_packed_and_assembled_losslessly(
    awkward_docs, awkward_rows
):
    capacity = 128
    pieces_df = split_into_pieces(
        awkward_docs, vocabulary_path(WORD_VOCABULARY), capacity
    )
    packed_df = pack_pieces(pieces_df, capacity, pieces_per_group=400)
    packed_rows = packed_df.collect()
    expected = [
        (doc_id, start // capacity, start, len(piece_tokens), piece_tokens.tobytes())
        for doc_id, text, _ in awkward_rows
        for token_ids in [np.array([*library_ids(text, WORD_VOCABULARY), 0], "<u4")]
        for start in range(0, len(token_ids), capacity)
        for piece_tokens in [token_ids[start : start + capacity]]
    ]
    assert_same_rows((row[:5] for row in packed_rows), expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(packed_rows, capacity)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.usefixtures("as_if_large")
def test_grouped_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [
        700 if n % 3 == 0 else int(rng.lognormvariate(6, 1)) % 2048 + 1
        for n in range(9000)
    ]
    rows = [
        (doc_id, 0, length, "mine", "mine") for doc_id, length in enumerate(lengths)
    ]
    schema = "doc_id long, piece int, length long, rank string, offset string"
    pieces_df = create_literal_table(spark, rows, schema)
    packed_df = pack_pieces(pieces_df.repartition(2), pieces_per_group=3000)
    assert count_valid_sequences(packed_df.collect(), 2048) < 1.01 * sum(lengths) / 2048
    assert packed_df.filter(F.col("rank") == "mine").count() == len(rows)
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), pieces_per_group=3000)
    ) == collect_sorted_rows(packed_df)


def test_handles_empty_input(no_docs):
    assert pack_pieces(
        split_into_pieces(no_docs, vocabulary_path(WORD_VOCABULARY))
    ).isEmpty()
