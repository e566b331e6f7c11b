"""Test quality rules against brute-force results on synthetic prose and corrupted text."""

import math
import random
import unicodedata
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from studyloom.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    build_language_references,
)
from tests.llm.brute_force import compute_quality_counts, tokenise
from tests.llm.corpus import (
    LANGUAGES,
    create_documents_df,
    generate_low_quality_text,
    create_documents_from_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import evaluate, get_physical_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(0)
    rows = [(0, generate_prose(rng, 300, lang), lang) for lang in [*LANGUAGES] * 20]
    rows += [(0, generate_low_quality_text(rng, 100, 0), "en")] * 40 + [
        (0, "too little text", "rare")
    ]
    return build_language_references(create_documents_df(spark, rows))


def get_kept_flags(spark, references, rows):
    docs = create_documents_df(
        spark, ((doc_id, *row) for doc_id, row in enumerate(rows))
    )
    return [
        kept
        for _, kept in collect_sorted_rows(
            apply_quality_rules(docs, references), "doc_id", "kept"
        )
    ]


def distance(counts, reference_probs):
    def entropy(probs):
        return -sum(p * math.log2(p) for p in probs if p)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [
        (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
    ]
    return math.sqrt(
        entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2
    )


def character_class(character):
    category = "symbol" if character in "#*$%&|<>" else unicodedata.category(character)
    return (
        1
        if character in " \n"
        else {"Ll": 0, "Lu": 2, "Nd": 3, "Po": 4}.get(category, 5)
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    expression = jensen_shannon_distance(F.col("p"), F.col("q"))
    actual = evaluate(spark, expression, "p array<double>, q array<double>", pairs)
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_references_contain_stop_words_and_ignore_duplicated_low_quality_text(
    references,
):
    references_by_lang = {row.lang: row.reference for row in references.collect()}
    assert references_by_lang.keys() == LANGUAGES.keys()
    assert [references_by_lang[lang].common_words[0] for lang in LANGUAGES] == [
        "the",
        "der",
        "de",
    ]
    assert references_by_lang["en"].class_shares[-1] < 0.001


def test_distances_match_python_implementation(spark, references):
    rng = random.Random(1)
    texts = [generate_prose(rng, 100 * size) + " 42 <b>" for size in range(1, 6)]
    reference = references.filter("lang = 'en'").first().reference
    for row in apply_quality_rules(
        create_documents_from_texts(spark, texts), references
    ).collect():
        class_counts, words = Counter(map(character_class, row.text)), tokenise(
            row.text
        )
        word_counts = [words.count(word) for word in reference.common_words]
        character_distance = distance(
            [class_counts[class_id] for class_id in range(6)], reference.class_shares
        )
        word_distance = distance(
            [*word_counts, len(words) - sum(word_counts)], reference.word_shares
        )
        assert (row.character_distance, row.word_distance) == pytest.approx(
            (character_distance, word_distance)
        )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_prose_and_rejects_low_quality_text_regardless_of_declared_lang(
    spark, references
):
    rng = random.Random(2)
    declared_langs = ["en", "de", "fr", None]
    cases = product([50, 80, 900], LANGUAGES, declared_langs)
    good_rows = [
        (generate_prose(rng, n_words, true_lang), lang)
        for n_words, true_lang, lang in cases
    ]
    bad_rows = [
        (generate_low_quality_text(rng, n, kind), lang)
        for n in (120, 900)
        for kind in range(4)
        for lang in declared_langs
    ]
    assert get_kept_flags(spark, references, good_rows + bad_rows) == [True] * len(
        good_rows
    ) + [False] * len(bad_rows)


def test_keeps_rare_language_prose_with_null_or_incorrect_lang(spark):
    rng = random.Random(4)
    corpus = [(0, generate_prose(rng, 3000), "en")] * 100 + [
        (0, generate_prose(rng, 2400, "de"), "de")
    ]
    skewed_references = build_language_references(create_documents_df(spark, corpus))
    assert skewed_references.filter("lang = 'de'").first().corpus_share < 0.01
    rows = list(
        product(
            [generate_prose(rng, 900, "de"), generate_low_quality_text(rng, 900, 0)],
            [None, "en", "de"],
        )
    )
    assert get_kept_flags(spark, skewed_references, rows) == [True] * 3 + [False] * 3


@pytest.mark.usefixtures("as_if_large")
def test_finds_nearest_reference_among_hundreds_of_rare_languages(spark, references):
    rng = random.Random(5)
    lang_tags = F.explode(F.lit([f"en-{index}" for index in range(350)]))
    dialect_references = references.filter("lang = 'en'").withColumn("lang", lang_tags)
    long_tail_references = dialect_references.union(references).withColumn(
        "corpus_share", F.lit(1 / 353)
    )
    texts = [
        generate_prose(rng, 900, "de"),
        generate_prose(rng, 900, "fr"),
        generate_low_quality_text(rng, 900, 1),
        "short",
        None,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text, None) for text in texts] * 2)
    )
    actual = apply_quality_rules(docs, long_tail_references).collect()
    assert Counter(actual) == Counter(apply_quality_rules(docs, references).collect())
    assert Counter(row.kept for row in actual) == {True: 4, False: 6}


def test_guards_and_base_rules_at_threshold_boundaries(spark, references):
    unique_words = [f"#{index}" for index in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    rows = [(" ".join(words), "rare") for words in word_lists]
    assert get_kept_flags(spark, references.limit(0), rows) == [
        False,
        True,
        True,
        False,
    ]
    result = apply_quality_rules(
        create_documents_from_texts(spark, map(" ".join, word_lists), "rare"),
        references,
    )
    actual = sorted(result.collect())
    assert [row.base_failed for row in actual] == [True, False, False, True]
    assert [row.character_distance is None for row in actual] == [
        True,
        False,
        False,
        False,
    ]
    assert not any(row.kept for row in actual)


@pytest.mark.parametrize("corpus_share", [0.3, 0.001])
def test_lang_without_reference_falls_back_to_character_distance(
    spark, references, corpus_share
):
    rng = random.Random(6)
    other_references = references.filter("lang != 'de'").withColumn(
        "corpus_share", F.lit(corpus_share)
    )
    class_shares = [row.reference.class_shares for row in other_references.collect()]
    texts = [
        generate_prose(rng, 900, "de"),
        generate_low_quality_text(rng, 120, 0),
        generate_low_quality_text(rng, 120, 1),
    ]
    docs = create_documents_df(spark, product([0], texts, ["", "EN", "de"]))
    actual = apply_quality_rules(docs, other_references).collect()
    assert (
        len(actual) == 9 and [row.text for row in actual if row.kept] == [texts[0]] * 3
    )
    for row in actual:
        class_counts = Counter(map(character_class, row.text))
        counts = [class_counts[class_id] for class_id in range(6)]
        min_distance = min(distance(counts, shares) for shares in class_shares)
        assert (
            row.character_distance == pytest.approx(min_distance)
            and row.word_distance is None
        )


def test_repeated_words_and_lines_are_counted_exactly(spark, references):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab#  \n\t", k=rng.randint(0, 120))) for _ in range(300)
    ]
    for row in apply_quality_rules(
        create_documents_from_texts(spark, texts), references
    ).collect():
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_quality_counts(
            row.text
        )


def test_evaluates_edge_case_rows_without_python_udfs(
    awkward_docs, awkward_rows, no_docs
):
    result = apply_quality_rules(awkward_docs)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    rows = result.collect()
    assert len(rows) == len(awkward_rows)
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_quality_counts(
            row.text
        )
        assert row.kept == (row.n_words >= 150) != row.base_failed
        assert row.reference == row.words == "mine"
    assert apply_quality_rules(no_docs).isEmpty()
