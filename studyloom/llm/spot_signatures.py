"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

A signature is an anchor (a common word such as "the") plus the chain of content words after it.
Anchors are frequent in prose and rare in menus and advertisements, so the set of signatures (the
fingerprint) captures a page's main content and ignores its boilerplate.

The Jaccard similarity of two sets is bounded by the ratio of their lengths, so sets are partitioned
by length and compared only within a partition and between adjacent ones. Only built-in Spark
functions are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.llm.columns import let, unnest_documents, nest_documents, sanitized_text
from studyloom.operators.clustering import connected_components
from studyloom.operators.joins import lookup_join
from studyloom.sources.scratch import materialise_to_parquet

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
FUNCTION_WORDS = tuple("""
    a an the this that it is are was were be been has have had can will do does and or of to in on
    at by for from with as
    der die das den dem des ein eine ist sind war hat wird sich nicht und oder von zu im mit
    auf für
    le la les un une du est sont et ou que qui de en au dans par pour sur avec pas
    el los las una es son se su no y o del al con por para
    """.split())

# Anything but a letter, mark or digit. The common characters are ruled out first, which is faster.
_SEPARATOR_PATTERN = r"[[^a-z ]&&[^\p{L}\p{M}\p{N}]]"
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9
# Prose starts a chain about every fifth word. Much sparser chains cover too little of a text.
_MAX_WORDS_PER_CHAIN = 8
_BLOCKING_KEYS = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSettings:
    """Signature settings: chains take ``chain_length`` content words at a stride of ``distance``."""

    anchors: Sequence[str] = FUNCTION_WORDS
    chain_length: int = 2
    distance: int = 1


def spot_signatures(text: Column, settings: SpotSettings = SpotSettings()) -> Column:
    """Return the text's distinct signatures as a sorted, non-empty array of 64-bit hashes.

    Case and punctuation are ignored, only the last of consecutive anchors is used, and chains may
    be truncated at the end of the text. If there is less than one chain per eight words, every word
    also starts a signature, so that one line of prose does not represent the whole text. A text
    with no words is hashed directly, so that such texts do not all match.
    """
    offsets = [settings.distance * i - 1 for i in range(1, settings.chain_length + 1)]

    def build_signatures(words: Column) -> Column:
        def hash_anchored_chains(content_positions: Column) -> Column:
            def hash_chain(pos: Column, rank: Column) -> Column:
                follows_anchor = (
                    pos - F.coalesce(F.get(content_positions, rank - 1), F.lit(-1)) > 1
                )
                chain_words = (
                    F.get(words, F.get(content_positions, rank + offset))
                    for offset in offsets
                )
                return F.when(
                    follows_anchor, F.xxhash64(F.get(words, pos - 1), *chain_words)
                )

            return F.array_compact(F.transform(content_positions, hash_chain))

        def hash_unanchored_chain(word: Column, pos: Column) -> Column:
            return F.xxhash64(
                word, *(F.get(words, pos + offset + 1) for offset in offsets)
            )

        def content_position(word: Column, pos: Column) -> Column:
            return F.when(~word.isin(*settings.anchors), pos)

        def apply_fallbacks(anchored: Column) -> Column:
            return (
                F.when(F.size(words) == 0, F.array(F.xxhash64(text)))
                .when(
                    F.size(anchored) >= F.size(words) / _MAX_WORDS_PER_CHAIN, anchored
                )
                .otherwise(
                    F.concat(anchored, F.transform(words, hash_unanchored_chain))
                )
            )

        return let(
            let(
                F.array_compact(F.transform(words, content_position)),
                hash_anchored_chains,
            ),
            apply_fallbacks,
        )

    words = F.array_remove(
        F.split(F.regexp_replace(F.lower(text), _SEPARATOR_PATTERN, " "), " "), ""
    )
    return F.sort_array(F.array_distinct(let(words, build_signatures)))


def length_partition(length: Column, min_similarity: float) -> Column:
    """Bucket lengths so that sets meeting ``min_similarity`` are at most one partition apart."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return F.floor(F.log(length) / -math.log(min_similarity * (1 - _EPSILON)))


def pruned_jaccard(left: Column, right: Column, min_similarity: float) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if below ``min_similarity``.

    The intersection is skipped when the partitions or lengths already rule out a match.
    """
    lengths = F.size(left), F.size(right)
    partitions = [length_partition(length, min_similarity) for length in lengths]
    are_adjacent = F.abs(partitions[0] - partitions[1]) <= 1
    may_match = are_adjacent & (
        F.least(*lengths) / F.greatest(*lengths) >= min_similarity
    )

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (lengths[0] + lengths[1] - overlap)
        return F.when(jaccard >= min_similarity, jaccard).otherwise(0.0)

    return F.when(
        may_match, let(F.size(F.array_intersect(left, right)), compute_similarity)
    ).otherwise(0.0)


def fingerprint_documents(
    docs: DataFrame,
    comparison_cols: Mapping[str, str] | None = None,
    min_similarity: float = 0.02,
    settings: SpotSettings = SpotSettings(),
) -> DataFrame:
    """Add the ``fingerprint`` (16 hex digits per signature) and its ``length_partition``.

    ``comparison_cols`` maps names to other text columns, such as a later crawl of the same page.
    Each adds ``<name>_fingerprint`` and ``near_<name>``, its ``pruned_jaccard`` with the text.

    Identical texts have the same fingerprint in any corpus, and null is treated as empty. Long
    texts are not truncated. Rows are independent, so ids and duplicates do not matter. Input
    columns with the same names as added ones are overwritten.
    """
    comparison_cols = dict(comparison_cols or {})
    text_cols = {
        "own": "text",
        **{f"versus_{name}": column for name, column in comparison_cols.items()},
    }
    signature_cols = {
        name: spot_signatures(sanitized_text(text), settings)
        for name, text in text_cols.items()
    }
    new_cols = {
        "fingerprint": _as_hex("own"),
        "length_partition": length_partition(F.size("own"), min_similarity),
    }
    for name in comparison_cols:
        other_col = f"versus_{name}"
        new_cols[f"{name}_fingerprint"] = _as_hex(other_col)
        new_cols[f"near_{name}"] = pruned_jaccard(
            F.col("own"), F.col(other_col), min_similarity
        )
    return unnest_documents(
        nest_documents(docs, **signature_cols),
        *(col.alias(name) for name, col in new_cols.items()),
    )


def find_similarity_classes(
    docs: DataFrame,
    min_similarity: float = 0.8,
    settings: SpotSettings = SpotSettings(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id reachable via similar documents.

    The search is exact. Null and empty texts form one class. A class whose ids are all null has a
    null id, and duplicate rows are all returned. Other columns are ignored, and empty input returns
    no rows.

    Signature sets are deduplicated before matching. Within each index block, sets are first
    compared with one leader and then only with sets outside their class, which avoids an all-pairs
    comparison of near duplicates.
    """
    doc_signatures = docs.select(
        "doc_id", spot_signatures(sanitized_text(), settings).alias("signatures")
    )
    doc_signatures = materialise_to_parquet(
        doc_signatures.withColumn("node", F.xxhash64("signatures")), "signatures"
    )
    distinct = doc_signatures.groupBy("node").agg(
        F.any_value("signatures").alias("signatures"), F.min("doc_id").alias("first")
    )
    signature_sets = materialise_to_parquet(distinct, "signature-sets")
    index = materialise_to_parquet(
        _build_prefix_index(signature_sets, min_similarity), "signature-index"
    )

    leaders = index.groupBy(*_BLOCKING_KEYS).agg(F.min("node").alias("low"))
    leader_pairs = lookup_join(index, leaders, _BLOCKING_KEYS, "inner").select(
        F.col("node").alias("high"), "low"
    )
    initial_components = connected_components(
        _verify_pairs(leader_pairs, signature_sets, min_similarity)
    )
    candidate_pairs = _find_candidate_pairs(
        _assign_components(index, initial_components), min_similarity
    )
    edges = _verify_pairs(candidate_pairs, signature_sets, min_similarity).union(
        initial_components
    )

    members = materialise_to_parquet(
        _assign_components(
            signature_sets.drop("signatures"), connected_components(edges)
        ),
        "members",
    )
    class_ids = members.groupBy("component").agg(F.min("first").alias("class_id"))
    assignments = lookup_join(members, class_ids, ["component"], "inner").select(
        "node", "class_id"
    )
    return lookup_join(
        doc_signatures.select("doc_id", "node"), assignments, ["node"], "inner"
    ).drop("node")


def _as_hex(signatures: str) -> Column:
    digits = F.transform(
        signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
    )
    return F.lower(F.concat_ws("", digits))


def _build_prefix_index(signature_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Index each set by its rarest signatures, in its own length partition and the next.

    Similar sets must share one of these signatures (prefix filtering). ``n_left`` counts the set's
    signatures from this one onward, which bounds the overlap of two sets that share no rarer one.
    """
    entries = signature_sets.select(
        "node",
        F.size("signatures").alias("length"),
        F.explode("signatures").alias("signature"),
    )
    shared_signatures = entries.groupBy("signature").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("signature")
    )
    partition = length_partition(F.col("length"), min_similarity)
    return (
        lookup_join(
            entries,
            materialise_to_parquet(shared_signatures, "shared-signatures"),
            ["signature"],
            "inner",
        )
        .withColumn("n_left", F.row_number().over(frequency_window))
        .filter(F.col("n_left") >= F.col("length") * min_similarity - _EPSILON)
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .drop("count")
    )


def _assign_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_candidate_pairs(index: DataFrame, min_similarity: float) -> DataFrame:
    """Pair sets from different components that share a block and could reach the minimum overlap."""
    index = materialise_to_parquet(index, "classified-index")
    other_index = index.withColumnsRenamed(
        {name: f"other_{name}" for name in index.columns if name not in _BLOCKING_KEYS}
    )
    block_components = other_index.select(*_BLOCKING_KEYS, "other_component").distinct()
    probes = lookup_join(index, block_components, _BLOCKING_KEYS, "inner").filter(
        "other_component < component"
    )
    min_overlap = (
        (F.col("length") + F.col("other_length"))
        * min_similarity
        / (1 + min_similarity)
    )
    return (
        lookup_join(other_index, probes, [*_BLOCKING_KEYS, "other_component"], "inner")
        .filter(F.least("n_left", "other_n_left") >= min_overlap - _EPSILON)
        .select(F.greatest("node", "other_node"), F.least("node", "other_node"))
        .toDF("high", "low")
    )


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, min_similarity: float
) -> DataFrame:
    pairs = materialise_to_parquet(pairs.filter("high != low").distinct(), "candidates")
    for side in ("high", "low"):
        side_sets = signature_sets.select(
            F.col("node").alias(side), F.col("signatures").alias(f"{side}_set")
        )
        pairs = lookup_join(pairs, side_sets, [side], "inner")
    similarity = pruned_jaccard(F.col("high_set"), F.col("low_set"), min_similarity)
    return pairs.filter(similarity > 0).select("high", "low")
