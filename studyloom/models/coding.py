"""Suggest labels using classifiers trained on manually coded or reviewed records.

Each job trains on 80% of the labelled rows and saves the model. It then scores every row and
publishes the predictions along with its accuracy on the 20% holdout set.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.concurrency import run_concurrently
from studyloom.functions.columns import is_non_missing
from studyloom.models.text_classifier import TextClassifier
from studyloom.operators.terminology import map_terminology
from studyloom.sources.folders import Folder
from studyloom.sources.stored import StoredTable

MODEL = "model"
PREDICTIONS = "predictions"
ACCURACY = "accuracy"
REVIEW_LIST = "review_list"

# Labelled rows whose id is a multiple of this are held out for testing.
_TEST_EVERY = 5


def _train_and_publish(
    df: DataFrame, id_col: str, text_col: str, unlabelled_split: str, output: Folder
) -> DataFrame:
    """Train a classifier on the nullable ``label`` column and publish the model and its results.

    Returns the id, text and label columns with ``split``, ``prediction`` and ``confidence`` added.
    """
    split = (
        F.when(F.isnull("label"), unlabelled_split)
        .when(F.col(id_col) % _TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    df = df.select(id_col, text_col, "label", split.alias("split"))
    train_df = df.filter(F.col("split") == "train")
    model = TextClassifier.train(train_df, text_col, "label").save(output / MODEL)
    predictions = StoredTable(output / PREDICTIONS).replace(model.predict(df, text_col))

    is_correct = F.col("prediction").eqNullSafe(F.col("label"))
    accuracy = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("n_test"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    review_df = predictions.filter(F.col("split") == unlabelled_split).drop(
        "label", "split"
    )
    run_concurrently(
        output.spark,
        lambda: StoredTable(output / ACCURACY).replace(accuracy),
        lambda: StoredTable(output / REVIEW_LIST).replace(review_df),
    )
    return predictions


def train_question_router(questions: DataFrame, output: Folder) -> DataFrame:
    """Train on reviewed questions and predict each question's filter, even with no keyword hit."""
    is_reviewed = F.isnotnull("reviewed_column") & F.isnotnull("reviewed_value")
    reviewed_filter = F.struct(
        F.col("reviewed_column").alias("target_column"),
        F.col("reviewed_value").alias("filter_value"),
    )
    df = questions.withColumn("label", F.when(is_reviewed, reviewed_filter))
    predictions = _train_and_publish(
        df, "question_id", "question", "unlabelled", output
    )
    return predictions.select("question_id", "split", "prediction.*")


def suggest_disposition_codes(
    forms: DataFrame, dictionary: DataFrame, output: Folder
) -> DataFrame:
    """Suggest a standard term from each form's free-text reason, for forms left uncoded."""
    df = map_terminology(
        forms.filter(is_non_missing("it_dsterm")), "it_dsdecod", dictionary, "label"
    )
    return _train_and_publish(df, "row_id", "it_dsterm", "uncoded", output).select(
        "row_id",
        "split",
        F.col("label").alias("dsdecod"),
        F.col("prediction").alias("suggested_code"),
        "confidence",
    )


def suggest_organ_class(adae: DataFrame, output: Folder) -> DataFrame:
    """Suggest a system organ class from each reported term, for uncoded and misspelled events."""
    known_class = F.when(is_non_missing("aesoc"), F.upper("aesoc"))
    df = adae.filter(is_non_missing("aeterm")).withColumn("label", known_class)
    return _train_and_publish(df, "row_id", "aeterm", "uncoded", output).select(
        "row_id",
        "split",
        F.col("label").alias("known_class"),
        F.col("prediction").alias("suggested_class"),
    )
