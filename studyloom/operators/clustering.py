"""Cluster texts that are connected by chains of single-character edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.operators.joins import lookup_join
from studyloom.sources.scratch import materialise_to_parquet

# Two 64-bit halves, so that hash collisions are negligible even among trillions of texts.
_DIGEST_COLUMNS = ["digest_1", "digest_2"]


def find_single_edit_edges(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return edges (``high``, ``low``) between the ids of distinct texts at edit distance 1.

    Avoids pairwise comparison by generating every single-character deletion variant of each text.
    A variant that equals another full text indicates a deletion. Texts with the same variant at the
    same position differ by a substitution; each is linked only to the lowest id among them, which
    gives the same connected components as linking all pairs.
    """
    variants = materialise_to_parquet(
        _compute_deletion_digests(texts, id_col, text_col), "shortened-texts"
    )
    deletion_variants = variants.filter(~F.col("is_whole"))
    full_texts = variants.filter("is_whole").select(
        F.col("node").alias("other"), *_DIGEST_COLUMNS
    )
    shared_variants = (
        deletion_variants.groupBy(*_DIGEST_COLUMNS, "position")
        .agg(F.min("node").alias("other"), F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > 1)
    )
    deletions = deletion_variants.join(full_texts, _DIGEST_COLUMNS).select(
        "node", "other"
    )
    substitutions = deletion_variants.join(
        shared_variants, [*_DIGEST_COLUMNS, "position"]
    ).select("node", "other")
    return _canonicalise_edges(deletions.union(substitutions))


def _compute_deletion_digests(
    texts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Compute digests of each full text and of the text without the character at ``position``.

    A digest is the XOR of one hash per character and position (Zobrist hashing). Deleting a
    character leaves the prefix unchanged and shifts the suffix left by one, so cumulative XORs give
    all of a text's digests in linear time.
    """
    # The pattern also matches the empty string at the end; deleting that yields the full text.
    exploded_characters = F.posexplode(
        F.regexp_extract_all(text_col, F.lit("(?s).?"), 0)
    )
    characters = texts.repartition(id_col).select(
        F.col(id_col).alias("node"), exploded_characters.alias("position", "character")
    )
    position = F.col("position")
    is_end = F.col("character") == ""
    ordered_window = Window.partitionBy("node").orderBy("position")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_digest(digest_col: str) -> Column:
        char_hash, shifted_hash = (
            F.when(is_end, 0).otherwise(
                F.xxhash64(F.lit(digest_col), index, "character")
            )
            for index in (position, position - 1)
        )
        prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
        shifted_xor = F.bit_xor(shifted_hash)
        suffix_hash = shifted_xor.over(full_window).bitwiseXOR(
            shifted_xor.over(running_window)
        )
        return prefix_hash.bitwiseXOR(suffix_hash).alias(digest_col)

    return characters.select(
        "node",
        "position",
        is_end.alias("is_whole"),
        *map(compute_digest, _DIGEST_COLUMNS)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (lowest) id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the number of iterations is logarithmic in path length.
    A node's neighbours are never collected into a single task.
    """
    edges = materialise_to_parquet(edges, "links")
    while not _is_star_forest(edges):
        edges = materialise_to_parquet(
            _small_star(materialise_to_parquet(_large_star(edges), "links")), "links"
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _canonicalise_edges(pairs: DataFrame) -> DataFrame:
    """Orient id pairs from the higher id to the lower, dropping self-loops and duplicates."""
    src, dst = pairs.columns
    ordered = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return ordered.filter(F.col("high") != F.col("low")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return _canonicalise_edges(
        lookup_join(edges, min_neighbours, ["low"]).select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    min_neighbours = _get_min_neighbours(edges)
    return _canonicalise_edges(
        lookup_join(edges, min_neighbours, ["high"])
        .select("low", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "high").alias("points"), F.count("*").alias("n_links")
    )
    return degrees.filter(F.col("points") & (F.col("n_links") > 1)).isEmpty()
