"""Tests for SentencePiece segmentation sampling: distribution, seeding and round-trip decoding."""

from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from studyloom.llm.piece_lattice import PieceModel
from studyloom.llm.piece_sampling import decode_pieces, sample_pieces
from studyloom.llm.queries import PIECE_VOCABULARY
from studyloom.llm.tokenizer import vocabulary_path
from studyloom.sources.lookups import create_literal_table
from tests.llm.corpus import create_documents_from_texts
from tests.support import collect_sorted_rows


@cache
def model():
    return PieceModel(vocabulary_path(PIECE_VOCABULARY))


@cache
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))


def enumerate_segmentations(escaped_text):
    """Yield every segmentation, using byte fallback only for out-of-vocabulary characters."""
    if not escaped_text:
        yield ()
    for end in range(1, len(escaped_text) + 1):
        prefix_ids = (library().piece_to_id(escaped_text[:end]),)
        if library().is_unknown(prefix_ids[0]):
            if end > 1:
                continue
            prefix_ids = tuple(
                library().piece_to_id(f"<0x{byte:02X}>")
                for byte in escaped_text[0].encode()
            )
        yield from (
            prefix_ids + suffix_ids
            for suffix_ids in enumerate_segmentations(escaped_text[end:])
        )


@pytest.mark.parametrize("alpha", [0, 0.2, 1])
@pytest.mark.parametrize("text", ["there", "an  été", "да①to"])
def test_sampled_segmentations_match_exact_distribution(text, alpha):
    n_samples = 40_000
    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁")))
    weights = np.exp(
        [alpha * model().log_probabilities[list(path)].sum() for path in paths]
    )
    expected = n_samples * weights / weights.sum()
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, n_samples)
    observed = Counter(
        map(tuple, model().sample(pa.repeat(text, n_samples), seeds, alpha).to_pylist())
    )
    assert set(observed) <= set(paths) and len(paths) > 5
    assert np.all(
        np.abs([observed[path] for path in paths] - expected)
        < 5 * np.sqrt(expected) + 2
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.text("ab ▁\n"), min_size=1, max_size=4),
    st.integers(0, 2**62),
)
def test_sampling_round_trips_and_is_independent_of_batching(texts, seed):
    seeds = np.full(len(texts), seed)
    batch_ids = model().sample(pa.array(texts), seeds, 0.2)
    assert model().decode(batch_ids).to_pylist() == texts
    assert [
        library().decode(token_ids) or "" for token_ids in batch_ids.to_pylist()
    ] == texts
    assert model().sample(pa.array(texts[-1:]), seeds[-1:], 0.2)[0] == batch_ids[-1]


@pytest.mark.parametrize("unit", ["a", " ", "на"])
def test_very_long_single_word_round_trips(unit):
    texts = pa.array([unit * 1_000_000])
    assert model().decode(model().sample(texts, np.zeros(1, np.int64), 0.2)) == texts


def test_edge_case_rows_round_trip(awkward_docs, awkward_rows, no_docs):
    rows = decode_pieces(sample_pieces(awkward_docs, model()), model()).collect()
    assert len(rows) == len(awkward_rows)
    assert all(row.decoded == (row.text or "") and row["row"] == "mine" for row in rows)
    assert decode_pieces(sample_pieces(no_docs, model()), model()).isEmpty()


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark):
    docs = create_documents_from_texts(
        spark, ["the same sentence is segmented differently in every document"] * 20
    )
    baseline = collect_sorted_rows(sample_pieces(docs, model()), "doc_id", "ids")
    assert len({tuple(token_ids) for _, token_ids in baseline}) == 20
    assert (
        collect_sorted_rows(
            sample_pieces(docs.repartition(7), model()), "doc_id", "ids"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(sample_pieces(docs, model(), seed=1), "doc_id", "ids")
        != baseline
    )


def test_decoding_external_token_ids_matches_sentencepiece(spark):
    token_ids = library().encode("Hello, wörld ①", add_bos=True, add_eos=True)
    encoded_df = create_literal_table(
        spark, [(1, token_ids), (2, None), (3, token_ids[:-2])], "n int, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model()), "n", "decoded") == [
        (1, "Hello, wörld ①"),
        (2, ""),
        (3, "Hello, wörld �"),
    ]
