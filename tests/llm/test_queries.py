"""Test the corpus queries and pipeline on a stored corpus."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from studyloom.llm import queries
from studyloom.llm.tables import read_documents
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import materialise_to_parquet
from tests.llm import brute_force
from tests.llm.brute_force import (
    count_valid_sequences,
    library_ids,
    compute_simhash_groups,
)
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    read_records,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return {row["doc_id"]: row["text"] for row in read_records(corpus_dir, "documents")}


@pytest.fixture(scope="module")
def quality(corpus_dir):
    return {row["doc_id"]: row["quality"] for row in read_records(corpus_dir, "labels")}


@pytest.fixture
def run(spark, corpus_dir, texts):
    """Return a function that collects a query's sorted rows and asserts one row per document."""

    def run_query(query):
        result = sorted(query(spark, corpus_dir).collect())
        assert [row.doc_id for row in result] == sorted(texts)
        return result

    return run_query


def held_out(rows):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    return [row for row in rows if row.held_out]


def test_secret_scan(run, texts):
    rows = run(queries.secret_scan)
    for row in rows:
        spans = brute_force.find_high_confidence_secrets(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        secret_types = [span[0] for span in spans]
        assert row[1:4] == tuple(map(secret_types.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert any(row.spans for row in rows)


def test_token_counts_and_token_files(run, texts):
    offset = 0
    for count_row, file_row in zip(run(queries.token_counts), run(queries.token_files)):
        text = texts[count_row.doc_id]
        ids = library_ids(text)
        assert count_row[1:] == (len(text.encode()), len(ids), len(ids) > 512)
        assert file_row[1:] == (
            offset,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4")),
        )
        offset += len(ids) + 1


def test_language_accuracy_on_held_out_documents(run, corpus_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_records(corpus_dir, "documents")
    }
    rows = held_out(run(queries.language_mixtures))
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in rows]) > 0.98


def test_quality_accuracy_on_held_out_documents(run, quality):
    rows = [
        row for row in held_out(run(queries.quality_scores)) if row.doc_id in quality
    ]
    assert np.mean([row.predicted == quality[row.doc_id] for row in rows]) > 0.97


def test_quality_verdicts(run, texts, quality):
    rows = run(queries.quality_verdicts)
    assert all(
        row[1:6] == brute_force.compute_quality_counts(texts[row.doc_id])
        for row in rows
    )
    eval_rows = [row for row in rows if row.doc_id in quality and not row.base_failed]
    assert np.mean([row.kept == quality[row.doc_id] for row in eval_rows]) > 0.98


def test_near_duplicates(run, texts):
    expected = compute_simhash_groups(sorted(texts.items()))
    expected_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in expected
    ]
    assert_same_rows(run(queries.near_duplicates), expected_hex)


def test_sampled_pieces(run):
    assert all(row.is_lossless for row in run(queries.sampled_pieces))


def test_packed_pieces(spark, corpus_dir, texts):
    packed = queries.packed_pieces(spark, corpus_dir).collect()
    n_tokens = sum(
        len(library_ids(text, queries.WORD_VOCABULARY)) + 1 for text in texts.values()
    )
    assert sum(row.length for row in packed) == n_tokens
    assert count_valid_sequences(packed, 2048) < 1.01 * n_tokens / 2048


@pytest.mark.parametrize("query", [queries.token_counts, queries.packed_pieces])
@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_executor_loss(spark, corpus_dir, query):
    result = query(spark, corpus_dir)
    before = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == before


class TestPipeline:
    def stage_results(self, spark, docs, data_dir):
        input_dtypes = docs.dtypes
        for name, stage in corpus_pipeline.PIPELINE_STAGES:
            assert docs.dtypes == input_dtypes
            docs = materialise_to_parquet(stage(spark, docs, data_dir), name)
            yield docs.collect()

    def test_each_stage_processes_previous_stage_output(
        self, spark, corpus_dir, quality
    ):
        docs = read_documents(spark, corpus_dir)
        score_filtered, rule_filtered, deduplicated, redacted, packed = (
            self.stage_results(spark, docs, corpus_dir)
        )

        passed_ids = {row.doc_id for row in score_filtered}
        assert (
            np.mean(
                [(doc_id in passed_ids) == label for doc_id, label in quality.items()]
            )
            > 0.98
        )
        valid_length_ids = {
            row.doc_id for row in score_filtered if len(row.text.split()) >= 50
        }
        assert {row.doc_id for row in rule_filtered} <= valid_length_ids and len(
            rule_filtered
        ) > 0.99 * len(valid_length_ids)

        groups = {group for _, _, group in compute_simhash_groups(rule_filtered)}
        assert sorted(row.doc_id for row in deduplicated) == sorted(groups)
        assert len(deduplicated) < len(rule_filtered)

        for before, after in zip(sorted(deduplicated), sorted(redacted), strict=True):
            assert (before != after) == bool(
                brute_force.find_high_confidence_secrets(before.text)
            )
            assert not brute_force.find_high_confidence_secrets(
                after.text
            ) and after.n_chars == len(after.text)

        lengths = (
            len(library_ids(row.text, queries.WORD_VOCABULARY)) + 1 for row in redacted
        )
        assert sum(row.length for row in packed) == sum(lengths)
        assert count_valid_sequences(packed, 2048) > 0
        assert_same_rows(
            collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)), packed
        )

    @pytest.mark.parametrize(
        "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]]
    )
    def test_preserves_input_columns_for_edge_case_rows(
        self, spark, awkward_docs, tmp_path, stage
    ):
        labels = create_literal_table(
            spark, [(100, 1), (101, 1)], "doc_id long, quality int"
        )
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        result = stage(spark, awkward_docs, str(tmp_path))
        assert result.dtypes == awkward_docs.dtypes
        assert (
            set()
            < set(collect_sorted_rows(result))
            <= set(collect_sorted_rows(awkward_docs))
        )

    def test_empty_input_produces_empty_output(self, spark, no_docs, corpus_dir):
        assert not any(self.stage_results(spark, no_docs, corpus_dir))
