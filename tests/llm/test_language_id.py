"""Tests for language identification, using synthetic languages mixed in known proportions."""

import random

import numpy as np
import pytest

from studyloom.llm.language_id import (
    estimate_proportions,
    identify_languages,
    infer_mixture,
    train_language_profiles,
)
from tests.llm.corpus import (
    LANGUAGES,
    create_documents_df,
    create_documents_from_texts,
    generate_prose,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(0)
    rows = [(0, generate_prose(rng, 200, lang), lang) for lang in [*LANGUAGES] * 10]
    invalid_rows = [(1, "unlabelled words", None), (2, None, "xx"), (3, "123", "yy")]
    return train_language_profiles(create_documents_df(spark, rows + invalid_rows))


def get_language_mixtures(spark, profiles, texts):
    rows = (
        identify_languages(create_documents_from_texts(spark, texts), profiles)
        .orderBy("doc_id")
        .collect()
    )
    return [dict(row.mixture) for row in rows]


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((300, 2)) ** 4
    counts = rng.integers(1, 5, 300).astype(float)
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = counts @ np.log(likelihoods @ [grid, 1 - grid])
    proportions, log_likelihood = estimate_proportions(likelihoods, counts)
    assert proportions[0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.005
    )
    assert log_likelihood == pytest.approx(grid_log_likelihoods.max(), abs=0.02)


def test_adds_language_only_if_likelihood_gain_exceeds_penalty():
    likelihoods = np.eye(2) + 1e-3
    assert infer_mixture(likelihoods, np.array([2, 98]), penalty=4)[0] == [(1, 1.0)]
    mixture, score = infer_mixture(likelihoods, np.array([2, 98]), penalty=0.5)
    assert dict(mixture) == pytest.approx({1: 0.98, 0: 0.02}, abs=0.002)
    assert score == mixture[0][1]


def test_tie_selects_first_language_and_halves_score():
    assert infer_mixture(np.ones((1, 2)), np.ones(1), penalty=4) == ([(0, 1.0)], 0.5)


def test_identifies_languages_and_proportions_in_unseen_texts(spark, profiles):
    assert profiles.languages == ["de", "en", "fr"]
    rng = random.Random(1)
    expected_mixtures = [
        {"en": 1},
        {"de": 1},
        {"fr": 0.7, "en": 0.3},
        {"de": 0.5, "en": 0.3, "fr": 0.2},
    ]
    texts = [
        " ".join(
            generate_prose(rng, int(300 * proportion), lang)
            for lang, proportion in expected.items()
        )
        for expected in expected_mixtures
    ]
    for actual, expected in zip(
        get_language_mixtures(spark, profiles, texts), expected_mixtures, strict=True
    ):
        assert list(actual) == list(expected) and actual == pytest.approx(
            expected, abs=0.03
        )


def test_texts_without_letters_are_undetermined(awkward_docs, awkward_rows, profiles):
    rows = identify_languages(awkward_docs, profiles).collect()
    assert len(rows) == len(awkward_rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in profiles.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.mixture) == ("und", 0, [])


def test_model_size_is_bounded_with_many_languages(spark):
    rows = [
        (n, f"{chr(0x4E00 + n)}{chr(0x5E00 + n)} " * 5, f"lang{n}") for n in range(150)
    ]
    docs = create_documents_df(spark, rows)
    profiles = train_language_profiles(docs)
    assert profiles.log_probabilities.size <= 2**24
    assert identify_languages(docs, profiles).filter("lang_pred != lang").isEmpty()


def test_handles_empty_input_and_empty_training_set(spark, no_docs, profiles):
    assert identify_languages(no_docs, profiles).isEmpty()
    predictions_df = identify_languages(
        create_documents_from_texts(spark, ["words"]), train_language_profiles(no_docs)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
