"""Tests for held-out accuracy and data leakage in the trained models."""

from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from studyloom.jobs.disposition import load_dictionary
from studyloom.models import coding, dropout
from studyloom.models.text_classifier import TextClassifier
from studyloom.queries import models
from studyloom.sources.domains import Domains
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.stored import StoredTable
from tests.support import read_records, collect_sorted_rows, table


def assert_reported_accuracy(output, matches):
    metrics = StoredTable(output / coding.ACCURACY).read()
    assert metrics.collect() == [(len(matches), pytest.approx(mean(matches)))]


class TestQuestionRouter:
    def test_accuracy_and_saved_model_inference(self, spark, programme_dir, output):
        labels = {
            row["question_id"]: (row["reviewed_column"], row["reviewed_value"])
            for row in read_records(programme_dir, "questions")
        }
        routed = coding.train_question_router(
            Domains(spark, programme_dir)["questions"], output
        )
        assert collect_sorted_rows(routed, "question_id") == sorted(zip(labels))
        held_out = routed.filter("split = 'test'").collect()
        matches = [row[2:] == labels[row.question_id] for row in held_out]
        assert mean(matches) >= 0.85
        assert_reported_accuracy(output, matches)

        # The unseen questions are synthetic.
        texts = create_literal_table(
            spark, zip(["any QUEASINES", "???", "", None]), "text string"
        )
        predicted = TextClassifier.load(output / coding.MODEL).predict(texts, "text")
        rows_by_text = {row.text: row for row in predicted.collect()}
        assert rows_by_text["any QUEASINES"].prediction == ("AETERM", "NAUSEA")
        assert rows_by_text["???"].prediction
        assert (
            rows_by_text["???"].confidence
            < 0.01
            < rows_by_text["any QUEASINES"].confidence
        )
        assert rows_by_text[None][1:] == rows_by_text[""][1:]

    def test_predictions_ignore_text_case_and_held_out_labels(
        self, spark, awkward_dir, output
    ):
        is_held_out = (F.col("question_id") % 5 == 0) & F.isnotnull("reviewed_value")
        altered = Domains(spark, awkward_dir)["questions"].withColumns(
            {
                "question": F.upper("question"),
                "reviewed_value": F.when(is_held_out, "LEAK").otherwise(
                    F.col("reviewed_value")
                ),
            }
        )
        routed = models.learned_question_router(spark, awkward_dir)
        assert collect_sorted_rows(
            coding.train_question_router(altered, output)
        ) == collect_sorted_rows(routed)

    def test_predictions_are_null_without_training_rows(self, spark, output):
        label = {"reviewed_column": "AESEV", "reviewed_value": "MILD"}
        questions = [
            {"question_id": 5, **label},
            {"question_id": 6, "reviewed_value": "MILD"},
        ]
        routed = coding.train_question_router(
            table(spark, "questions", questions), output
        )
        assert collect_sorted_rows(routed) == [
            (5, "test", None, None),
            (6, "unlabelled", None, None),
        ]


def test_disposition_codes_are_accurate_with_lower_confidence_on_errors(
    spark, programme_dir, output
):
    domains = Domains(spark, programme_dir)
    forms = domains["ds_raw"]
    dictionary = load_dictionary(domains)
    rows = coding.suggest_disposition_codes(forms, dictionary, output).collect()
    held_out = [row for row in rows if row.split == "test"]
    matches = [row.suggested_code == row.dsdecod for row in held_out]
    assert mean(matches) >= 0.9
    assert_reported_accuracy(output, matches)

    assert all(0 <= row.confidence <= 1 for row in rows)
    error_confidence = mean(
        row.confidence for row, is_match in zip(held_out, matches) if not is_match
    )
    assert error_confidence < mean(row.confidence for row in held_out)
    review_list = StoredTable(output / coding.REVIEW_LIST).read()
    uncoded = [(row.row_id, row.suggested_code) for row in rows if row.dsdecod is None]
    assert collect_sorted_rows(review_list, "row_id", "prediction") == sorted(uncoded)


def test_known_term_keeps_label_when_contained_in_more_frequent_term(spark):
    rows = [("ERYTHEMA", "SKIN")] * 20 + [("PATCH AREA ERYTHEMA", "GENERAL")] * 60
    examples = create_literal_table(spark, rows, "text string, label string")
    predicted = TextClassifier.train(examples, "text", "label").predict(
        examples, "text"
    )
    assert collect_sorted_rows(predicted, "text", "prediction") == rows


def test_organ_class_model_generalizes_to_unseen_spellings(spark, programme_dir):
    terms = {
        row["row_id"]: row["aeterm"] for row in read_records(programme_dir, "adae")
    }
    rows = models.suggest_organ_class(spark, programme_dir).collect()
    training_terms = {terms[row.row_id] for row in rows if row.split == "train"}
    held_out = [row for row in rows if row.split == "test"]
    unseen_rows = [row for row in held_out if terms[row.row_id] not in training_terms]
    assert mean(row.suggested_class == row.known_class for row in held_out) >= 0.9
    assert mean(row.suggested_class == row.known_class for row in unseen_rows) >= 0.8


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "source", "text"),
    [
        (models.suggest_organ_class, "adae", "aeterm"),
        (models.suggest_disposition_codes, "ds_raw", "it_dsterm"),
    ],
)
def test_edge_case_texts_get_labels_seen_in_training(
    spark, awkward_dir, query, source, text
):
    rows = query(spark, awkward_dir).collect()
    records = read_records(awkward_dir, source)
    ids_with_text = [
        record["row_id"] for record in records if record[text] not in (None, "", "NA")
    ]
    assert sorted(row.row_id for row in rows) == sorted(ids_with_text)
    training_labels = {label for _, split, label, *_ in rows if split == "train"}
    for row_id, split, label, suggestion, *_ in rows:
        assert split == (
            "uncoded" if label is None else "train" if row_id % 5 else "test"
        )
        assert suggestion in training_labels


@pytest.mark.parametrize(
    "query",
    [
        models.learned_question_router,
        models.suggest_disposition_codes,
        models.suggest_organ_class,
        models.dropout_risk,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


class TestDropout:
    def test_held_out_auc_meets_threshold(self, spark, programme_dir, output):
        tables = Domains(spark, programme_dir).load("dm", "adae", "vs")
        risks = dropout.publish_dropout_risk(*tables, output)
        held_out = risks.filter("split = 'test'").collect()
        pos_scores = [row.risk for row in held_out if row.left_early]
        neg_scores = [row.risk for row in held_out if not row.left_early]
        auc = mean(
            (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
        )
        assert auc >= 0.64
        metrics = StoredTable(output / dropout.PERFORMANCE).read().first()
        assert metrics.area_under_roc == pytest.approx(auc) and metrics.n_test == len(
            held_out
        )

    def test_predicts_risk_despite_missing_values(self, spark, awkward_dir):
        risks = models.dropout_risk(spark, awkward_dir).collect()
        assert risks and all(0 <= row.risk <= 1 for row in risks)
        assert all(
            (row.split == "test") == row.usubjid.endswith(("0", "5")) for row in risks
        )

    def test_features_exclude_data_after_first_four_weeks(self, spark):
        def offset_date(days):
            return (date(2023, 1, 1) + timedelta(days)).isoformat()

        dm = [
            {
                "usubjid": str(days),
                "rfxstdtc": offset_date(0),
                "rfxendtc": offset_date(days),
            }
            for days in (27, 28, 167, 168)
        ]
        features = dropout.build_dropout_features(
            table(spark, "dm", dm),
            table(
                spark,
                "adae",
                [{"usubjid": "28", "aestdtc": offset_date(d)} for d in (-1, 0, 27, 28)],
            ),
            table(
                spark,
                "vs",
                [{"usubjid": "28", "vsdtc": offset_date(d)} for d in (27, 27, 28)],
            ),
        )
        feature_columns = ["n_prior_events", "n_events", "n_visit_days"]
        assert collect_sorted_rows(
            features, "usubjid", "left_early", *feature_columns
        ) == [
            ("167", True, 0, 0, 0),
            ("168", False, 0, 0, 0),
            ("28", True, 1, 2, 1),
        ]
        single_class_risks = dropout.predict_dropout(features.filter("left_early"))
        assert collect_sorted_rows(single_class_risks, "risk") == [(0.75,), (0.75,)]
