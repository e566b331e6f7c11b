"""A classifier for short clinical texts that is trained, stored and applied as tables.

Each feature of a text votes for its most frequent training label. The vote's weight falls steeply
as the feature's label purity drops, so stop words contribute almost nothing. Training is two
aggregations and prediction is a join, so neither the vocabulary nor the label set has to fit in
one machine's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.operators.counting import count_records_by
from studyloom.operators.joins import lookup_join
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import materialise_to_parquet
from studyloom.sources.stored import StoredTable

# Word unigrams, word bigrams, and character 4-grams for robustness to typos.
_FEATURE_PATTERNS = (r"(?=( \S+ ))", r"(?= (\S+ \S+))", r"(?=(.\S\S.))")
_WEIGHT_EXPONENT = 4
# Weight multiplier for the full-text feature, so that a known term is not outvoted by n-grams that
# it shares with a longer, more frequent one.
_EXACT_MATCH_WEIGHT = 8
# Weights are scaled to integers so that their sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def _normalise_text(text_col: str) -> Column:
    """Case-fold the text. Uppercasing first also folds pairs such as German sharp s and "SS"."""
    return F.lower(F.upper(F.coalesce(text_col, F.lit(""))))


def _explode_features(texts: DataFrame) -> DataFrame:
    """Explode ``_text`` into one row per feature. A shared bias feature gives every text a vote."""
    words = F.concat(
        F.lit(" "), F.regexp_replace("_text", r"[^\p{L}\p{N}]+", " "), F.lit(" ")
    )
    features = F.concat(
        F.array(F.lit(""), F.concat(F.lit("="), "_text")),
        *(
            F.regexp_extract_all("_words", F.lit(pattern))
            for pattern in _FEATURE_PATTERNS
        ),
    )
    return (
        texts.withColumn("_words", words)
        .withColumn("feature", F.explode(F.array_distinct(features)))
        .withColumn("is_whole", F.col("feature").startswith("="))
        .withColumn("feature", F.xxhash64("feature"))
        .drop("_text", "_words")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A voting classifier. ``votes`` holds one ``label`` and ``weight`` per ``feature``."""

    votes: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, text_col: str, label_col: str
    ) -> TextClassifier:
        """Train on labelled rows. Case is ignored, and the label may be of any orderable type."""
        pairs = examples.select(
            _normalise_text(text_col).alias("_text"), F.col(label_col).alias("label")
        )
        counts = (
            _explode_features(count_records_by(pairs, ["_text", "label"], "n"))
            .groupBy("feature", "is_whole", "label")
            .agg(F.sum("n").alias("n"))
        )
        # Smooth the denominator to avoid overconfidence in features seen only once or twice.
        purity = F.max("n") / (F.sum("n") + 1)
        n_votes = F.when(F.col("is_whole"), _EXACT_MATCH_WEIGHT).otherwise(1)
        return cls(
            counts.groupBy("feature", "is_whole")
            .agg(
                F.max(F.struct("n", "label"))["label"].alias("label"),
                F.ceil(purity**_WEIGHT_EXPONENT * n_votes * _WEIGHT_SCALE).alias(
                    "weight"
                ),
            )
            .drop("is_whole")
        )

    @classmethod
    def load(cls, folder: Folder) -> TextClassifier:
        return cls(StoredTable(folder).read())

    def save(self, folder: Folder) -> TextClassifier:
        """Save the model and return a classifier backed by the stored table."""
        return TextClassifier(StoredTable(folder).replace(self.votes))

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``prediction`` and a ``confidence`` from 0 to 1; null only if the model is empty.

        Texts are deduplicated before scoring. Feature rows carry a digest instead of the text,
        since a long text has thousands of features.
        """
        key = F.md5(_normalise_text(text_col)).alias("_key")
        features = _explode_features(
            df.select(key, _normalise_text(text_col).alias("_text")).distinct()
        )
        label_scores = (
            lookup_join(features.drop("is_whole"), self.votes, ["feature"], "inner")
            .groupBy("_key", "label")
            .agg(F.sum("weight").alias("weight"))
        )
        predictions = label_scores.groupBy("_key").agg(
            F.max(F.struct("weight", "label"))["label"].alias("prediction"),
            (F.max("weight") / (F.sum("weight") + _WEIGHT_SCALE)).alias("confidence"),
        )
        predictions = materialise_to_parquet(predictions, "predictions")
        return lookup_join(df.select("*", key), predictions, ["_key"]).drop("_key")
