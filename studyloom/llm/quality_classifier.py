"""Supervised document quality classification.

Word vectors are trained on all texts by random indexing and pooled per document. A two-layer
network is fitted to a bounded sample of the labelled documents, then used to score every document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.llm.batches import make_chunked_udf, flatten, unflatten
from studyloom.llm.columns import sanitized_text, with_struct_fields
from studyloom.llm.network import Network, fit_calibrated
from studyloom.llm.word_vectors import (
    DIMENSIONS,
    N_POOLS,
    WordVectors,
    train_word_vectors,
)
from studyloom.sources.scratch import materialise_to_parquet

_N_INPUTS = N_POOLS * DIMENSIONS
# Averaged unit vectors have small norms, so rescale them to suit the network's initialisation.
_INPUT_GAIN = 4


@dataclass(frozen=True)
class QualityClassifier:
    word_vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(_extract_features(self.word_vectors, texts))


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityClassifier:
    """Train word vectors on all of ``docs`` and fit the network to ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null ids, unmatched ids and
    other quality values are ignored, and multiple labels for an id are averaged. The network is
    trained on at most ``max_examples`` labelled documents, sampled by hash; only their feature
    vectors are collected. Unless the sample contains both classes, every text gets the same score.
    """
    spark = docs.sparkSession
    word_vectors = train_word_vectors(docs)
    broadcast_vectors = spark.sparkContext.broadcast(word_vectors)

    def encode_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * _N_INPUTS
        return unflatten(
            _extract_features(broadcast_vectors.value, texts).ravel(), offsets
        )

    quality = F.col("quality").cast("double")
    labelled = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = _sample_lowest_hashes(
        labelled.withColumn("hash", F.xxhash64("doc_id")), max_examples
    )
    features = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("hash"),
            "label",
            make_chunked_udf(spark, encode_features, "binary")("text").alias("inputs"),
        )
    )
    # Many rows may share a sampled id, so reapply the limit after the join.
    examples = _sample_lowest_hashes(
        features.dropDuplicates(["hash"]), max_examples
    ).toArrow()
    inputs, _ = flatten(examples["inputs"].combine_chunks())
    inputs = inputs.view(np.float32).reshape(-1, _N_INPUTS)
    return QualityClassifier(
        word_vectors, fit_calibrated(inputs, examples["label"].to_numpy())
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score``, the probability that a text is good, and ``predicted`` (1 if >= 0.5, else 0).

    Scores depend only on the full text, so ids are ignored and duplicate texts score the same. Null
    and empty texts are scored as the zero vector. Existing columns with the two output names are
    overwritten.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array) -> pa.Array:
        # Round off floating-point noise that depends on a row's position in the matrix product.
        scores = broadcast_classifier.value.scores(texts).round(12)
        return pa.StructArray.from_arrays(
            [scores, np.int32(scores >= 0.5)], ["score", "predicted"]
        )

    score_udf = make_chunked_udf(
        docs.sparkSession, score_batch, "score double, predicted int"
    )
    return with_struct_fields(docs, score_udf(sanitized_text()))


def _sample_lowest_hashes(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``hash``, prefiltering so tasks send fewer rows."""
    df = materialise_to_parquet(df, "examples")
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(F.col("hash") / 2.0**64 + 0.5 <= fraction).orderBy("hash").limit(size)
    )


def _extract_features(word_vectors: WordVectors, texts: pa.Array) -> np.ndarray:
    return _INPUT_GAIN * word_vectors.pool(texts).reshape(-1, _N_INPUTS)
