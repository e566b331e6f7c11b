"""Test token counts and token files against the tokenizers library."""

import json
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from studyloom.llm.batches import BatchMemoizer
from studyloom.llm.elias_fano import EliasFano
from studyloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from studyloom.llm.token_counts import count_tokens, select_most_frequent
from studyloom.llm.token_files import TokenShard, read_token_files, write_token_files
from studyloom.llm.tokenizer import SegmentTokenizer, vocabulary_path
from tests.llm.brute_force import library_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_from_texts
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

FRAGMENTS = [*"aZé1 \n\t.'=|<  ̸\x1c€я😀", "  ", "'s", "<|endoftext|>", "word"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)

segment_tokenizer = cache(SegmentTokenizer.from_file)


class TestSegmentTokenizer:
    @pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
    @settings(max_examples=400, deadline=None)
    @given(texts=st.lists(TEXTS, min_size=1, max_size=4))
    def test_ids_and_piece_counts_match_tokenizers_library(self, name, texts):
        tokenizer = segment_tokenizer(vocabulary_path(name))
        expected = [library_ids(text, name) for text in texts]
        ids, offsets = tokenizer.encode(pa.array(texts), end_id=7)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            [*e, 7] for e in expected
        ]

        pre_tokens, indices, offsets = tokenizer.pre_tokenize(pa.array(texts))
        n_pieces = np.array(list(map(tokenizer.n_pieces, pre_tokens.to_pylist())))[
            indices
        ]
        assert list(map(sum, np.split(n_pieces, offsets[1:-1]))) == list(
            map(len, expected)
        )

    def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(self):
        definition = json.loads(Path(vocabulary_path(BYTE_VOCABULARY)).read_bytes())
        definition["pre_tokenizer"]["add_prefix_space"] = True
        definition = json.dumps(definition)
        text = "one, two\nthree"
        ids, _ = SegmentTokenizer(definition).encode(pa.array([text]), end_id=0)
        assert ids.tolist() == [*Tokenizer.from_str(definition).encode(text).ids, 0]

    def test_memoizer_evicts_and_recomputes_recent_entries(self):
        cache_misses = []
        memoizer = BatchMemoizer(
            lambda texts: cache_misses.extend(texts) or map(str.upper, texts),
            capacity=4,
        )
        assert memoizer(list("abcde")) == list("ABCDE") and memoizer(
            list("ea")
        ) == list("EA")
        assert cache_misses == list("abcdee")


class TestTokenCounts:
    @pytest.mark.parametrize("n_broadcast", [0, 50, 100_000])
    def test_counts_tokens_for_all_edge_case_rows(
        self, awkward_docs, awkward_rows, n_broadcast
    ):
        counts = count_tokens(
            awkward_docs, vocabulary_path(BYTE_VOCABULARY), n_broadcast
        )
        expected = [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text, _ in awkward_rows
        ]
        assert_same_rows(counts.collect(), expected)

    @pytest.mark.usefixtures("as_if_large")
    def test_preserves_heavily_duplicated_rows(self, spark):
        duplicates = spark.range(70_000).select(
            F.lit(1).alias("doc_id"), F.lit("a b").alias("text")
        )
        counts = count_tokens(
            duplicates, vocabulary_path(BYTE_VOCABULARY), n_broadcast=1
        )
        assert collect_sorted_rows(counts.groupBy(*counts.columns).count()) == [
            (1, 3, 2, 70_000)
        ]

    def test_empty_input_produces_empty_output(self, no_docs):
        assert count_tokens(no_docs, vocabulary_path(BYTE_VOCABULARY)).isEmpty()

    @pytest.mark.parametrize("limit", [0, 100, 7000, 10_000])
    def test_broadcast_size_respects_limit_despite_ties(self, spark, limit):
        zipf_exprs = "string(id) AS pre_token", "10000 div id AS occurrences"
        pre_tokens = spark.range(1, 10_001).selectExpr(*zipf_exprs)
        most_frequent = select_most_frequent(pre_tokens, limit)
        selected_rows = set(most_frequent.collect())
        all_rows = set(pre_tokens.collect())
        assert 0.95 * limit <= len(selected_rows) <= limit
        max_excluded_count = max(
            (row.occurrences for row in all_rows - selected_rows), default=0
        )
        assert all(row.occurrences >= max_excluded_count for row in selected_rows)
        assert "Exchange" not in get_physical_plan(
            most_frequent
        ) and "TakeOrdered" not in get_physical_plan(most_frequent)


class TestEliasFano:
    @settings(deadline=None)
    @given(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 20), max_size=600).map(
            sorted
        )
    )
    def test_round_trip(self, values):
        restored = EliasFano.from_bytes(
            EliasFano.encode(np.array(values, np.uint64)).to_bytes()
        )
        assert restored.take(np.arange(len(values))[::-1]).tolist() == values[::-1]

    def test_encoded_size_is_within_one_bit_per_value_of_lower_bound(self):
        offsets = np.random.default_rng(0).geometric(1 / 1000, 50_000).cumsum()
        encoded = EliasFano.encode(offsets)
        min_bits_per_value = np.log2(np.e * offsets[-1] / len(offsets))
        assert 8 * len(encoded.to_bytes()) / len(offsets) < min_bits_per_value + 1
        assert np.array_equal(encoded.take(np.arange(len(offsets))), offsets)

    def test_rejects_unsorted_input_and_out_of_range_index(self):
        with pytest.raises(ValueError, match="ascending"):
            EliasFano.encode([2, 1])
        with pytest.raises(IndexError):
            EliasFano.encode([1, 2]).take([2])


class TestTokenFiles:
    def test_edge_case_rows_round_trip_in_order(
        self, awkward_docs, awkward_rows, output
    ):
        output_dir = output / "with space é%"
        path = vocabulary_path(BYTE_VOCABULARY)
        assert (
            write_token_files(awkward_docs, output_dir, path, shard_tokens=500).count()
            > 8
        )
        stored_rows = sorted(
            read_token_files(output_dir).collect(), key=lambda row: row.start
        )

        doc_ids = [row.doc_id for row in stored_rows]
        assert doc_ids == sorted(
            doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
        )
        lengths = [row.n_tokens for row in stored_rows]
        assert [row.start for row in stored_rows] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert_same_rows(
            ((row.doc_id, row.n_tokens, zlib.crc32(row.ids)) for row in stored_rows),
            (
                (doc_id, len(token_ids), zlib.crc32(token_ids))
                for doc_id, text, _ in awkward_rows
                for token_ids in [np.array([*library_ids(text), 0], "<u4")]
            ),
        )

    @pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
    def test_shard_is_readable_without_spark(
        self, spark, configure, output, end_id, id_type
    ):
        configure("spark.sql.shuffle.partitions", "1")
        docs = create_documents_from_texts(spark, EDGE_CASE_TEXTS)
        path = vocabulary_path(BYTE_VOCABULARY)
        (manifest_entry,) = write_token_files(docs, output, path, end_id).collect()
        expected = [[*library_ids(text), end_id] for text in EDGE_CASE_TEXTS]
        shard_path = f"{output.path}/{manifest_entry.file}"
        assert np.fromfile(
            shard_path, id_type, manifest_entry.n_tokens
        ).tolist() == sum(expected, [])
        with TokenShard(shard_path) as shard:
            assert [shard[index].tolist() for index in range(len(shard))] == expected

    def test_duplicate_rows_are_spread_across_shards(self, spark, output):
        duplicates = spark.range(0, 800, numPartitions=8).selectExpr(
            "1 AS doc_id", "'a' AS text"
        )
        manifest = write_token_files(
            duplicates, output, vocabulary_path(BYTE_VOCABULARY)
        )
        assert manifest.agg(F.sum("n_documents"), F.count("*") >= 4).first() == (
            800,
            True,
        )

    def test_ignores_partial_files_and_does_not_overwrite_committed_output(
        self, spark, output
    ):
        docs = create_documents_from_texts(spark, ["a", "b"])
        path = vocabulary_path(BYTE_VOCABULARY)
        output.write_text("tokens-000000-0000-stray.bin", "half written")
        write_token_files(docs, output, path)
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write_token_files(docs, output, path)
        with pytest.raises(ValueError, match="not a complete token file"):
            TokenShard(f"{output.path}/tokens-000000-0000-stray.bin")
        assert collect_sorted_rows(read_token_files(output), "doc_id", "start") == [
            (0, 0),
            (1, 2),
        ]

    def test_empty_input_produces_empty_output(self, no_docs, output):
        assert write_token_files(
            no_docs, output, vocabulary_path(BYTE_VOCABULARY)
        ).isEmpty()
        assert read_token_files(output).isEmpty()
