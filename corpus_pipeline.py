"""Filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.columns import nest_documents
from studyloom.llm.credentials import redact_credentials
from studyloom.llm.packing import split_into_pieces, pack_pieces
from studyloom.llm.quality_classifier import score_quality, train_quality_classifier
from studyloom.llm.quality_rules import apply_quality_rules
from studyloom.llm.queries import WORD_VOCABULARY
from studyloom.llm.simhash import drop_near_duplicates
from studyloom.llm.tables import read_documents, read_training_labels
from studyloom.llm.tokenizer import vocabulary_path
from studyloom.session import build_session
from studyloom.sources.scratch import materialise_to_parquet


def keep_predicted_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by predicted quality. Null text is scored as empty; without labels, keep all rows."""
    classifier = train_quality_classifier(docs, read_training_labels(spark, sf_dir))
    scored = score_quality(nest_documents(docs, text=F.col("text")), classifier)
    return scored.filter(F.col("predicted") == 1).select("row.*")


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules, which reject null and empty text. Duplicates get the same result."""
    evaluated = apply_quality_rules(
        nest_documents(docs, text=F.col("text"), lang=F.col("lang"))
    )
    return evaluated.filter("kept").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row with the lowest id per near-duplicate group, even if ids repeat."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted = redact_credentials(nest_documents(docs, text=F.col("text")))
    updated = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    row = F.when(F.col("text") != F.col("row.text"), updated).otherwise(F.col("row"))
    return redacted.select(F.inline(F.array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and sequence position. Null text becomes one end token."""
    pieces = split_into_pieces(docs, vocabulary_path(WORD_VOCABULARY))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("quality_classifier", keep_predicted_good),
    ("quality_rules", keep_passing_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
