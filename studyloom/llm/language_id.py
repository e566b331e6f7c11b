"""Language identification for potentially multilingual documents.

A document is modelled as a mixture: each word comes from one language, with a likelihood based on
its byte n-grams. Expectation-maximisation (EM) estimates the proportions. Languages are then added
greedily, largest proportion first, if they improve the log-likelihood by more than a penalty. This
follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014), using EM instead of their Gibbs sampler.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    make_chunked_udf,
    split_batches,
    flatten,
    map_batches,
    split_words,
    unflatten,
)
from studyloom.llm.columns import sanitized_text, with_struct_fields
from studyloom.sources.scratch import materialise_to_parquet

UNDETERMINED = "und"

_NGRAM_ORDERS = range(2, 5)
_HASH_BITS = 18
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Caps the broadcast model size: with more than 64 languages, each gets fewer hash buckets.
_MODEL_CELLS = 1 << 24
_MIN_BUCKETS = 256
_LANGUAGES_IN_MEMORY = 32
# Smoothing weight of the distribution pooled over all languages, to avoid zero probabilities.
_POOLED_SHARE = 0.01
# Floor on a word's relative likelihood, since any word may be a proper name or a loanword.
_MIN_ODDS = 1e-3
# EM stops once an iteration improves the log-likelihood by less than this.
_TOLERANCE = 1e-2

_NON_LETTERS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)
_MIXTURE_ARROW_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_RESULT_ARROW_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "mixture": _MIXTURE_ARROW_TYPE}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The log-probability of each n-gram bucket (columns) in each language (rows)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        n_languages, n_buckets = self.log_probabilities.shape
        totals = np.zeros((n_languages, len(words)))
        for word_ids, buckets in _iter_hashed_ngrams(words):
            buckets &= n_buckets - 1
            for total, log_probability in zip(totals, self.log_probabilities):
                total += np.bincount(
                    word_ids, log_probability.take(buckets), len(words)
                )
        # Each n-gram order covers the whole word, so average across orders instead of summing.
        return (
            np.exp((totals - totals.max(axis=0)) / len(_NGRAM_ORDERS)) + _MIN_ODDS
        ).T.copy()


def train_language_profiles(
    docs: DataFrame, label_col: str = "lang"
) -> LanguageProfiles:
    """Train n-gram profiles on rows with a non-null ``label_col``, including duplicate rows.

    Languages whose texts contain no letters are skipped. Empty input yields no languages.
    """

    def count_ngrams(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
        for chunk in split_batches(batches):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                words, indices, _ = _split_alphabetic_words(texts)
                word_counts = np.bincount(indices)
                for word_ids, buckets in _iter_hashed_ngrams(words):
                    np.add.at(totals[language.as_py()], buckets, word_counts[word_ids])
                if len(totals) > _LANGUAGES_IN_MEMORY:
                    yield _counts_to_batch(*totals.popitem())
        yield from (_counts_to_batch(*item) for item in totals.items())

    labelled = docs.select(
        sanitized_text().alias("text"), F.col(label_col).cast("string").alias("lang")
    )
    partial_counts = map_batches(
        labelled.dropna(), count_ngrams, "lang string, bucket long, n long"
    )
    counts = materialise_to_parquet(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    n_languages = counts.select("lang").distinct().count()
    if n_languages * _MIN_BUCKETS > _MODEL_CELLS:
        raise ValueError(
            f"{label_col} has {n_languages} values, far more than there are languages"
        )
    n_buckets = 1 << min(
        _HASH_BITS, (_MODEL_CELLS // max(n_languages, 1)).bit_length() - 1
    )

    bucket_counts = F.collect_list(F.struct("bucket", "n")).alias("cells")
    per_language = (
        counts.groupBy("lang")
        .agg(bucket_counts)
        .select("lang", "cells.bucket", "cells.n")
    )
    distributions = {
        language: np.float32(
            np.bincount(np.array(buckets) % n_buckets, n, n_buckets) / sum(n)
        )
        for language, buckets, n in per_language.toLocalIterator(
            prefetchPartitions=True
        )
    }
    languages = sorted(distributions)
    probs = np.array(
        [distributions[language] for language in languages], np.float32
    ).reshape(-1, n_buckets)
    pooled = (probs.sum(axis=0) + 1 / n_buckets) / (n_languages + 1)
    return LanguageProfiles(
        languages, np.log((1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0
) -> DataFrame:
    """Add the primary language ``lang_pred``, its ``score``, and ``mixture``, largest share first.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the
    word count. The score is the primary language's share of the words, multiplied by its
    probability relative to the unselected languages. Ties are broken alphabetically.

    Null texts, texts without letters, and all texts when ``profiles`` is empty get ``und``, score 0
    and an empty mixture. Predictions depend only on the full text, not on ids or duplicate rows.
    Existing columns with the three output names are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(texts: pa.Array) -> pa.Array:
        languages = broadcast_profiles.value.languages
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if languages:
            words, indices, offsets = _split_alphabetic_words(texts)
            likelihoods = broadcast_profiles.value.word_likelihoods(words)
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, r"\pL")
            ).to_pylist():
                word_ids, counts = np.unique_counts(
                    indices[offsets[row] : offsets[row + 1]]
                )
                shares, score = infer_mixture(likelihoods[word_ids], counts, penalty)
                mixture = [(languages[index], share) for index, share in shares]
                results[row] = mixture[0][0], score, mixture
        return pa.array(results, _RESULT_ARROW_TYPE)

    return with_struct_fields(
        docs,
        make_chunked_udf(docs.sparkSession, identify_batch, _RESULT_SCHEMA)(
            sanitized_text()
        ),
    )


def infer_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[list[tuple[int, float]], float]:
    """Return the selected (language index, share) pairs, largest first, and the top one's score.

    ``likelihoods`` has one row per distinct word and one column per language. ``counts`` holds the
    word frequencies.
    """
    counts = counts.astype(float)
    min_gain = penalty * np.log1p(counts.sum())
    monolingual_ll = counts @ np.log(likelihoods)
    all_shares, max_ll = estimate_proportions(likelihoods, counts)
    selected = [int(monolingual_ll.argmax())]
    shares = np.ones(1)
    best_ll = monolingual_ll.max()
    for candidate in np.argsort(-all_shares, kind="stable").tolist():
        if (
            max_ll - best_ll <= min_gain
        ):  # The full mixture is an upper bound for any subset.
            break
        if candidate not in selected:
            expanded = [*selected, candidate]
            expanded_shares, expanded_ll = estimate_proportions(
                likelihoods[:, expanded], counts
            )
            if expanded_ll - best_ll > min_gain:
                selected = expanded
                shares = expanded_shares
                best_ll = expanded_ll
    mixture = sorted(
        zip(selected, shares.tolist()), key=lambda pair: (-pair[1], pair[0])
    )
    unselected_odds = np.exp(np.delete(monolingual_ll, selected) - best_ll).sum()
    return mixture, mixture[0][1] / (1 + unselected_odds)


def estimate_proportions(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the columns' mixture proportions with EM and return them with the log-likelihood."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    weights = counts / counts.sum()
    previous_ll = -np.inf
    while True:
        marginals = likelihoods @ shares
        log_likelihood = counts @ np.log(marginals)
        if log_likelihood - previous_ll < _TOLERANCE:
            return shares, log_likelihood
        shares = shares * ((weights / marginals) @ likelihoods)
        previous_ll = log_likelihood


def _split_alphabetic_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lowercase and apply ``split_words``, also splitting on ASCII digits and punctuation."""
    data, offsets = flatten(pc.utf8_lower(texts))
    return split_words(
        unflatten(_NON_LETTERS_TO_SPACE.take(data), offsets, pa.string())
    )


def _iter_hashed_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and hash buckets for the byte n-grams of space-padded words."""
    data, offsets = flatten(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    byte_to_word = np.arange(len(words), dtype=np.int32).repeat(np.diff(offsets))
    for chunk_start in range(0, len(data), CHUNK_BYTES):
        window = slice(chunk_start, chunk_start + CHUNK_BYTES + max(_NGRAM_ORDERS) - 1)
        chunk = data[window]
        word_ids = byte_to_word[window]
        codes = chunk.astype(np.uint32)
        for order in _NGRAM_ORDERS:
            codes = codes[:-1] << 8 | chunk[order - 1 :]
            starts = np.flatnonzero(
                (word_ids[: len(codes)] == word_ids[order - 1 :])[:CHUNK_BYTES]
            )
            yield word_ids[starts], (
                codes[starts] * _HASH_FACTOR >> 32 - _HASH_BITS
            ).astype(np.intp)


def _counts_to_batch(language: str, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts)
    languages = pa.repeat(language, len(buckets))
    return pa.record_batch({"lang": languages, "bucket": buckets, "n": counts[buckets]})
