"""Tests for the quality classifier and its components, using synthetic prose and corrupted text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from studyloom.llm import quality_classifier
from studyloom.llm.network import fit_calibrated, fit_temperature
from studyloom.llm.quality_classifier import score_quality, train_quality_classifier
from studyloom.llm.word_vectors import train_word_vectors
from studyloom.sources.lookups import create_literal_table
from tests.llm.corpus import (
    generate_low_quality_text,
    create_documents_from_texts,
    generate_prose,
)
from tests.support import collect_sorted_rows


def create_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, quality int")


def test_words_in_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    texts = [f"my {pet} sleeps" for pet in ("cat", "dog")] + ["on monday morning"]
    vectors = train_word_vectors(create_documents_from_texts(spark, texts))
    cat, dog, monday = vectors.pool(pa.array(["cat", "dog", "monday"]))[:, 0]
    assert cat @ dog > 0.3 > abs(cat @ monday)
    single_partition_vectors = train_word_vectors(
        create_documents_from_texts(spark, texts).coalesce(1)
    )
    assert np.array_equal(single_partition_vectors.vectors, vectors.vectors)

    pooled_blank, pooled = vectors.pool(pa.array([" ", "cat dog cat dog"]))
    assert not pooled_blank.any()
    assert np.allclose(pooled[0], (cat + dog) / 2) and np.allclose(pooled[2], dog / 4)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_network_learns_xnor_and_calibrates_to_label_noise():
    rng = np.random.default_rng(0)
    inputs = rng.choice([-1.0, 1.0], (4000, 2))
    true_labels = inputs.prod(axis=1) > 0
    network = fit_calibrated(
        inputs, (true_labels ^ (rng.random(len(true_labels)) < 0.2)).astype(float)
    )
    assert network.probabilities(inputs) == pytest.approx(
        np.where(true_labels, 0.8, 0.2), abs=0.05
    )


def test_classifier_generalises_to_unlabelled_documents(spark):
    rng = random.Random(0)
    positives = [
        generate_prose(rng, rng.randint(20, 400), lang)
        for lang in ["en", "de", "fr"] * 80
    ]
    negatives = [
        generate_low_quality_text(rng, rng.randint(60, 400), kind) for kind in range(80)
    ]
    docs = create_documents_from_texts(spark, positives + negatives)
    true_labels = list(enumerate([1] * len(positives) + [0] * len(negatives)))
    invalid_labels = [(None, 0), (5, None), (6, 7), (10**9, 0)]
    classifier = train_quality_classifier(
        docs, create_labels_df(spark, true_labels[::5] * 2 + invalid_labels)
    )
    predictions = collect_sorted_rows(
        score_quality(docs, classifier), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(predictions, true_labels, strict=True)
            ]
        )
        > 0.98
    )


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_calibrated", lambda inputs, _: len(inputs)
    )
    docs = spark.range(100).selectExpr("id % 10 AS doc_id", "string(id) AS text")
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(1000)])
    assert train_quality_classifier(docs, labels_df, max_examples=6).network == 6


def test_scores_all_edge_case_rows_using_only_their_text(
    spark, awkward_docs, awkward_rows
):
    labels_df = create_labels_df(
        spark, [(row[0], int(row[2] is not None)) for row in awkward_rows]
    )
    rows = score_quality(
        awkward_docs, train_quality_classifier(awkward_docs, labels_df)
    ).collect()
    assert len(rows) == len(awkward_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    text_score_pairs = {(row.text or "", row.score) for row in rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_trained_on_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_from_texts(spark, ["a", "b", None])
    scored_df = score_quality(
        docs, train_quality_classifier(docs, create_labels_df(spark, labels))
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(score, 1)] * 3


def test_handles_empty_input(spark, no_docs):
    classifier = train_quality_classifier(no_docs, create_labels_df(spark, [(1, 1)]))
    assert score_quality(no_docs, classifier).isEmpty()
