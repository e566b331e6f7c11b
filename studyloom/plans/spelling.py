"""Clustering of misspelled event terms, which would otherwise split report counts across rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.clustering import connected_components, find_single_edit_edges
from studyloom.operators.counting import count_records_by
from studyloom.operators.joins import lookup_join
from studyloom.sources.scratch import materialise_to_parquet


def cluster_term_spellings(adae: DataFrame) -> DataFrame:
    """Propose a canonical spelling for each reported term: the most frequent one in its cluster.

    Terms are upper-cased and trimmed. A cluster is a connected component of spellings linked by
    single-character edits.
    """
    term_counts = count_records_by(
        adae.filter(F.isnotnull("aeterm")), ["aeterm"], "n_records"
    )
    terms = materialise_to_parquet(
        term_counts.withColumn("spelling", F.trim(F.upper("aeterm"))), "terms"
    )
    # Generated IDs are non-deterministic, so materialise them before use.
    spellings = materialise_to_parquet(
        terms.groupBy("spelling")
        .agg(F.sum("n_records").alias("n_uses"))
        .withColumn("node", F.monotonically_increasing_id()),
        "spellings",
    )
    components = connected_components(
        find_single_edit_edges(spellings, "node", "spelling")
    )
    clustered = spellings.join(components, "node", "left").select(
        "spelling", "n_uses", F.coalesce("component", "node").alias("cluster")
    )
    canonical_terms = clustered.groupBy("cluster").agg(
        F.min_by("spelling", F.struct(-F.col("n_uses"), "spelling")).alias(
            "proposed_term"
        ),
        F.count("*").alias("n_spellings"),
    )
    mapped_terms = lookup_join(
        terms.join(clustered, "spelling"), canonical_terms, ["cluster"], "inner"
    )
    return mapped_terms.select(*terms.columns, "proposed_term", "n_spellings")
