"""Test spot signatures, pruned comparison and similarity classes against brute-force results."""

import random

import pytest
from pyspark.sql import functions as F

from studyloom.llm.spot_signatures import (
    SpotSettings,
    fingerprint_documents,
    find_similarity_classes,
)
from studyloom.sources.lookups import create_literal_table
from tests.llm.brute_force import (
    jaccard_similarity,
    find_component_min_ids,
    spot_signatures,
)
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_from_texts,
    generate_prose,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def fingerprint_pairs(spark, pairs, **options):
    docs = create_literal_table(spark, pairs, "text string, later string")
    return fingerprint_documents(docs, {"later": "later"}, **options).collect()


@pytest.mark.parametrize(
    ("chain_length", "distance", "threshold"), [(2, 1, 0.02), (3, 2, 0.5)]
)
def test_similarity_is_signature_jaccard_or_zero_below_threshold(
    spark, chain_length, distance, threshold
):
    rng = random.Random(0)
    texts = [
        generate_prose(rng, rng.randint(5, 200), lang)
        for lang in ["en", "de", "fr"] * 8
    ]
    pairs = [
        (text, apply_random_edits(rng, text, 2)[: rng.randint(0, 2 * len(text))])
        for text in texts
    ]
    pairs += [
        ("no anchors here", "no anchors there"),
        ("the the", "the"),
        ("?", "!"),
        (None, ""),
    ]
    settings = SpotSettings(chain_length=chain_length, distance=distance)
    for row in fingerprint_pairs(
        spark, pairs, min_similarity=threshold, settings=settings
    ):
        signatures, later_signatures = (
            spot_signatures(text, chain_length, distance) for text in row[:2]
        )
        assert len(row.fingerprint) == 16 * len(signatures)
        assert len(row.later_fingerprint) == 16 * len(later_signatures)
        assert row.near_later == (
            jaccard_similarity(signatures, later_signatures)
            if jaccard_similarity(signatures, later_signatures) >= threshold
            else 0
        )


def test_fingerprint_ignores_menus_case_and_punctuation(spark):
    article = "The mayor opened a new bridge to the north bank on Friday morning"
    with_boilerplate = f"Home | Sport | Login\n{article.upper().replace(' ', ', ')}!\nContact | Imprint"
    (row,) = fingerprint_pairs(spark, [(article, with_boilerplate)])
    assert row.fingerprint == row.later_fingerprint and row.near_later == 1


def test_shared_footer_does_not_make_unrelated_lists_similar(spark):
    # The lists and footer are synthetic test data.
    footer = "Thanks for reading the weekly digest"
    bolt_list, tea_list = (
        " ".join(f"{item}{n}" for n in range(60)) for item in ("bolt", "tea")
    )
    texts = [
        f"{body}\n{footer}"
        for body in ("", bolt_list, tea_list, tea_list.replace("tea30", "coffee"))
    ]
    (row,) = fingerprint_pairs(spark, [(texts[1], texts[2])])
    assert row.fingerprint != row.later_fingerprint and row.near_later < 0.1
    assert collect_sorted_rows(
        find_similarity_classes(create_documents_from_texts(spark, texts))
    ) == [(0, 0), (1, 1), (2, 2), (3, 2)]


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffles(
    awkward_docs, awkward_rows, no_docs
):
    result = fingerprint_documents(awkward_docs)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    pairs = [
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted_rows(result, "text", "fingerprint")
    ]
    assert len(pairs) == len(awkward_rows)
    assert (
        len(set(pairs))
        == len(dict(pairs))
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert result.filter(F.col("own") != "mine").isEmpty()
    assert fingerprint_documents(no_docs).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_classes_match_brute_force_components(spark, request, threshold):
    if threshold == 0.8:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    base_text = generate_prose(rng, 200)
    shared_prefix = generate_prose(rng, 60)
    texts = [apply_random_edits(rng, base_text, 2) for _ in range(50)]
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randint(3, 60))}" for _ in range(40)
    ]
    for _ in range(10):
        texts.append(generate_prose(rng, rng.randint(30, 150)))
        texts += [
            apply_random_edits(rng, texts[-1], rng.randint(1, 12)) for _ in range(5)
        ]
    rng.shuffle(texts)
    ids = range(len(texts))
    signature_sets = list(map(spot_signatures, texts))
    expected = find_component_min_ids(
        ids,
        signature_sets,
        lambda left, right: jaccard_similarity(left, right) >= threshold,
    )
    assert collect_sorted_rows(
        find_similarity_classes(create_documents_from_texts(spark, texts), threshold)
    ) == [*zip(ids, expected)]


def test_groups_edge_case_rows_by_text(awkward_docs, awkward_rows, no_docs):
    ids = [row[0] for row in awkward_rows]
    texts = [row[1] or "" for row in awkward_rows]
    expected = zip(ids, find_component_min_ids(ids, texts, str.__eq__))
    assert_same_rows(find_similarity_classes(awkward_docs).collect(), expected)
    assert find_similarity_classes(no_docs).isEmpty()
