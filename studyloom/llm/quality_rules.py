"""Quality filters for documents that are too short, too repetitive, or atypical of their language.

Two histograms per document are compared with a language reference using Jensen-Shannon distance:
character class frequencies and common word frequencies. The first detects markup, tables and
all-caps text; the second detects keyword lists. The reference histograms are computed over the
whole corpus. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.llm.columns import let, unnest_documents, nest_documents, sanitized_text
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import top_k
from studyloom.session import shuffle_partitions
from studyloom.sources.scratch import materialise_to_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
_SYMBOLS = "#*$%&|<>"
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase, digits and punctuation. Lowercase, whitespace and "other" are the remaining classes.
_RARE_CHAR_CLASSES = (r"[\p{Lu}\p{Lt}]", r"\p{N}", rf"[\p{{P}}&&[^{_SYMBOLS}]]")
_N_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3
# Common words are function words, which are short.
_MAX_COMMON_WORD_LENGTH = 6
# Minimum corpus share of a major language, which caps the number of major languages at 100.
_MAJOR_SHARE = 0.01
# The number of other references is unbounded, so they are compared in blocks of about this size.
_BLOCK_SIZE = 100


@dataclass(frozen=True)
class DivergenceRules:
    """Thresholds on a document's distance from a reference. Distances are base 2, from 0 to 1.

    A text that exceeds both thresholds is rejected. In a short text a single distance may be high
    by chance, so rejecting on one alone uses a looser limit. The squared threshold is increased by
    ``noise_factor`` times the expected sampling divergence for the text's length, plus an allowance
    for ``stray_characters`` atypical characters, such as a phone number.
    """

    max_character_distance: float = 0.18
    max_word_distance: float = 0.24
    noise_factor: float = 3.0
    stray_characters: int = 40
    n_common_words: int = 16
    # Minimum sample sizes: shorter texts get no word distance, and smaller languages no reference.
    min_words: int = MIN_WORDS
    min_reference_words: int = 2000


def build_language_references(
    docs: DataFrame, rules: DivergenceRules = DivergenceRules()
) -> DataFrame:
    """Return the ``corpus_share`` and ``reference`` of each ``lang`` that has enough text.

    A reference holds the language's median ``class_shares`` (robust to junk and duplicates), its
    ``common_words``, and their ``word_shares``, with a final entry for all other words.
    """
    texts = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    words = texts.select("lang", F.explode(_extract_words("text")).alias("word"))
    is_short = F.length("word") <= _MAX_COMMON_WORD_LENGTH
    candidate = F.when(
        is_short & F.col("word").rlike(r"\A[\p{L}\p{M}]+\z"), F.col("word")
    )
    word_counts = materialise_to_parquet(
        words.groupBy("lang", candidate.alias("word")).count(), "word-counts"
    )
    lang_totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    common_words = (
        top_k(
            word_counts.dropna(),
            rules.n_common_words,
            [F.desc("count"), "word"],
            "rank",
            ["lang"],
        )
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    word_shares = _normalize_counts(
        _append_remainder(F.col("common.count"), F.col("n_words"))
    )
    reference = F.struct(
        "class_shares",
        F.col("common.word").alias("common_words"),
        word_shares.alias("word_shares"),
    )
    corpus_share = F.col("n_words") / word_counts.agg(F.sum("count")).scalar()
    references = (
        lang_totals.filter(F.col("n_words") >= rules.min_reference_words)
        .join(common_words, "lang")
        .join(_median_class_shares(texts), "lang")
        .select(
            "lang", corpus_share.alias("corpus_share"), reference.alias("reference")
        )
    )
    return materialise_to_parquet(references.repartition(1), "language-references")


def apply_quality_rules(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Add text statistics, reference distances and a ``kept`` flag to each document.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` means fewer than 50 words, or
    over half of them repeated. Any other text is kept if ``character_distance`` and
    ``word_distance`` are both within their limits for the reference of its ``lang``. Other
    references act as fallbacks, major languages first, so a null or wrong ``lang`` does not reject
    good text. A text that matches no reference gets the distances of its best fit. If a language is
    too small for a reference, its common words are unknown, so its texts are scored only on
    ``character_distance`` from the other references. With no references, only the base rules apply.

    Null and empty texts have no words and fail. Distances are null below ``rules.min_words`` and
    where they do not apply. Long texts are not truncated. Rows are evaluated independently, so ids
    and duplicates do not matter. Input columns with the same names as added ones are overwritten.
    By default, ``references`` are built from ``docs``.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    is_major = F.col("corpus_share") >= _MAJOR_SHARE
    major_references = (
        references.filter(is_major).agg(F.collect_list("reference")).scalar()
    )
    df = nest_documents(docs, lang=F.col("lang").cast("string"))
    df = lookup_join(df, references.select("lang", "reference"), ["lang"])
    df = df.withColumn("words_apply", F.isnull("lang") | F.isnotnull("reference"))
    df = df.withColumns(
        {"text": sanitized_text("row.text"), "majors": major_references}
    )
    df = _with_counts(df.withColumn("words", _extract_words("text")))
    df = df.withColumn(
        "classes", _count_char_classes(F.col("text"), F.col("word_chars"))
    )

    def score_fit(reference: Column) -> Column:
        return _score_reference_fit(F.col("words"), reference, rules)

    best_major_fit = F.array_min(F.transform("majors", score_fit))
    fit_with_fallback = let(
        score_fit(F.col("reference")),
        lambda fit: F.when(fit["excess"] <= 0, fit).otherwise(
            F.least(fit, best_major_fit)
        ),
    )
    best_fit = F.when(F.isnull("reference"), best_major_fit).otherwise(
        fit_with_fallback
    )
    n_words = F.col("n_words")
    has_enough_words = n_words >= max(rules.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    df = df.withColumns(
        {
            "is_judged": has_enough_words,
            "fit": F.when(has_enough_words, best_fit),
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
        }
    )
    df = df.drop("lang", "reference", "majors", "text", "words")
    df = _refit_unmatched_rows(df, references.filter(~is_major), rules)
    passes_rules = ~F.col("base_failed") & F.coalesce(
        F.col("fit.excess") <= 0, F.lit(True)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return unnest_documents(
        df, *count_cols, "base_failed", passes_rules.alias("kept"), "fit.distances.*"
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return F.sqrt(F.greatest(_total(terms) / 2, F.lit(0.0)))


def _refit_unmatched_rows(
    df: DataFrame, references: DataFrame, rules: DivergenceRules
) -> DataFrame:
    """Score eligible unmatched rows against all ``references`` and keep each row's best ``fit``.

    Only those rows are shuffled. Fits are aggregated to one per row before being joined back.
    """
    n_blocks = math.ceil(references.count() / _BLOCK_SIZE)
    if n_blocks == 0:
        return df
    blocks = references.groupBy(
        F.pmod(F.xxhash64("lang"), F.lit(n_blocks)).alias("number")
    )
    blocks = materialise_to_parquet(
        blocks.agg(F.collect_list("reference").alias("block")), "reference-blocks"
    )
    is_unmatched = F.col("is_judged") & F.coalesce(F.col("fit.excess") > 0, F.lit(True))
    # Ids may not be unique, so unmatched rows get a surrogate key. Materialising keeps it stable.
    keyed = df.withColumn(
        "open_no", F.when(is_unmatched, F.monotonically_increasing_id())
    )
    keyed = materialise_to_parquet(keyed, "first-fits")
    unmatched = keyed.filter(F.isnotnull("open_no"))
    unmatched = unmatched.repartition(shuffle_partitions(df.sparkSession), "open_no")

    def best_fit_in_block(words: Column) -> Column:
        return F.array_min(
            F.transform(
                "block", lambda reference: _score_reference_fit(words, reference, rules)
            )
        )

    best_fit = F.least(
        "fit", let(_extract_words(sanitized_text("row.text")), best_fit_in_block)
    )
    block_fits = unmatched.crossJoin(blocks).select("open_no", best_fit.alias("fit"))
    fits = block_fits.groupBy("open_no").agg(F.min("fit").alias("fit"))
    refitted = unmatched.drop("fit").join(fits, "open_no")
    return keyed.filter(F.isnull("open_no")).unionByName(refitted).drop("open_no")


def _score_reference_fit(
    words: Column, reference: Column, rules: DivergenceRules
) -> Column:
    """Return a struct of ``excess`` (the largest margin over a limit) followed by both distances.

    Requires the ``classes`` and ``words_apply`` columns. The word distance is null unless
    ``words_apply`` is true.
    """
    class_counts = F.col("classes")
    words_apply = F.col("words_apply")
    common_words = reference["common_words"]
    common_word_counts = let(
        F.array_remove(
            F.transform(words, lambda word: F.array_position(common_words, word)), 0
        ),
        lambda ranks: F.transform(
            common_words,
            lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1)),
        ),
    )
    word_shares = _normalize_counts(
        _append_remainder(common_word_counts, F.size(words))
    )
    char_distance = jensen_shannon_distance(
        _normalize_counts(class_counts), reference["class_shares"]
    )
    word_distance = F.when(
        words_apply, jensen_shannon_distance(word_shares, reference["word_shares"])
    )
    distances = F.struct(
        char_distance.alias("character_distance"), word_distance.alias("word_distance")
    )
    # The expected divergence of n samples from k + 1 categories is about k / (8 n ln 2) bits.
    noise = rules.noise_factor / (8 * math.log(2))
    char_tolerance = noise * (_N_CHAR_CLASSES - 1) + rules.stray_characters / 2
    char_limit = F.sqrt(
        rules.max_character_distance**2 + char_tolerance / _total(class_counts)
    )
    word_limit = F.sqrt(
        rules.max_word_distance**2 + noise * F.size(common_words) / F.size(words)
    )

    def with_excess(distance_pair: Column) -> Column:
        char_distance = distance_pair["character_distance"]
        word_distance = distance_pair["word_distance"]
        margins = (
            char_distance - rules.max_character_distance,
            word_distance - rules.max_word_distance,
        )
        joint_excess = F.when(words_apply, F.least(*margins))
        excess = F.greatest(
            joint_excess, char_distance - char_limit, word_distance - word_limit
        )
        return F.struct(excess.alias("excess"), distance_pair.alias("distances"))

    return let(distances, with_excess)


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are rounded to three decimals so that an exact median needs at most 1,001 counters.
    """
    word_chars = F.length(F.regexp_replace("text", f"[{_WHITESPACE_CHARS}]+", ""))
    histograms = (
        texts.filter(F.col("text") != "")
        .select(
            "lang",
            let(word_chars, lambda n: _count_char_classes(F.col("text"), n)).alias(
                "classes"
            ),
        )
        .distinct()
        .select("lang", _normalize_counts(F.col("classes")).alias("shares"))
    )
    medians = (F.median(F.round(F.col("shares")[i], 3)) for i in range(_N_CHAR_CLASSES))
    # Add half a rounding step so that the medians cannot all be zero.
    shares = _normalize_counts(F.array(*(median + 0.0005 for median in medians)))
    return histograms.groupBy("lang").agg(shares.alias("class_shares"))


def _count_char_classes(text: Column, word_chars: Column) -> Column:
    """Count characters per class, stripping lowercase and whitespace first to reduce regex work."""

    def count_classes(remaining: Column) -> Column:
        rare_counts = (
            F.regexp_count(remaining, F.lit(pattern)) for pattern in _RARE_CHAR_CLASSES
        )
        counts = F.array(
            word_chars - F.length(remaining), F.length(text) - word_chars, *rare_counts
        )
        return _append_remainder(counts, F.length(text))

    return let(
        F.regexp_replace(text, f"[a-z{_WHITESPACE_CHARS}{_LOWERCASE_LETTERS}]+", ""),
        count_classes,
    )


def _with_counts(df: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return df.withColumns({name: count.cast("long") for name, count in counts.items()})


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash (high bits) and position (low bits) are packed into a long, so a fast sort
    finds the few candidates. Only those are then sorted by text, which makes the count exact.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(3)]

    def encode_trigram(_: Column, pos: Column) -> Column:
        return F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos

    def decode_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(pos)).alias("window"), pos.alias("place")
        )

    # The last two trigrams are incomplete, so they never match another.
    candidates = _items_with_duplicate_keys(
        F.transform(words, encode_trigram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["window"]
    )
    positions = F.transform(
        duplicates, lambda trigram: F.sequence(trigram["place"], trigram["place"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, i + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append the difference between ``total`` and the sum of ``counts``."""
    return let(
        counts.cast("array<double>"),
        lambda arr: F.array_append(arr, total - _total(arr)),
    )


def _normalize_counts(counts: Column) -> Column:
    def normalize(arr: Column) -> Column:
        return let(
            _total(arr), lambda total: F.transform(arr, lambda count: count / total)
        )

    return let(counts, normalize)
