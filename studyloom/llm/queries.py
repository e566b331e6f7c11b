"""Queries that run each corpus operator on a directory's full ``documents`` table.

Every query takes ``(spark, data_dir)``. Vocabulary files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.columns import sanitized_text
from studyloom.llm.credentials import CERTAIN_KINDS, find_credentials
from studyloom.llm.language_id import identify_languages, train_language_profiles
from studyloom.llm.packing import split_into_pieces, pack_pieces
from studyloom.llm.piece_lattice import PieceModel
from studyloom.llm.piece_sampling import decode_pieces, sample_pieces
from studyloom.llm.quality_classifier import score_quality, train_quality_classifier
from studyloom.llm.quality_rules import apply_quality_rules
from studyloom.llm.simhash import find_near_duplicate_groups
from studyloom.llm.spot_signatures import find_similarity_classes
from studyloom.llm.tables import is_held_out, read_documents, read_training_labels
from studyloom.llm.token_counts import count_tokens
from studyloom.llm.token_files import read_token_files, write_token_files
from studyloom.llm.tokenizer import vocabulary_path
from studyloom.sources.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 512


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans per document, with counts and a digest of the certain (base) kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    return find_credentials(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CERTAIN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.array_distinct("spans.credential"))
        .cast("long")
        .alias("n_credentials"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_documents(spark, data_dir), vocabulary_path(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using profiles fitted on the training split."""
    docs = read_documents(spark, data_dir)
    profiles = train_language_profiles(docs.filter(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(texts, profiles).drop("text")


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least 0.8."""
    return find_similarity_classes(read_documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    output_dir = create_scratch_folder(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir), output_dir, vocabulary_path(BYTE_VOCABULARY)
    )
    return _with_checksum(read_token_files(output_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), "text"
    )
    classifier = train_quality_classifier(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, classifier).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, language reference distances and ``kept`` flag."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return apply_quality_rules(docs).drop("text", "lang")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    return pack_pieces(_with_checksum(pieces))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample SentencePiece ids for each document and flag whether they round-trip to its text."""
    model = PieceModel(vocabulary_path(PIECE_VOCABULARY))
    sampled = sample_pieces(
        read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return decode_pieces(sampled, model).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.col("decoded") == sanitized_text()).alias("is_lossless"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
