"""Disposition, subject-level, safety report and cohort tests with hand-computed expected values."""

from datetime import date, datetime

import pytest

from studyloom.conventions import CohortFilter, KeywordRule
from studyloom.jobs.cohorts import answer_questions
from studyloom.operators.terminology import build_dictionary, map_terminology
from studyloom.plans import safety_report
from studyloom.plans.cohorts import get_cohort_members
from studyloom.plans.disposition import build_disposition, build_disposition_records
from studyloom.plans.routing import route_questions
from studyloom.plans.subject_level import last_known_alive, derive_treatment_start
from studyloom.sources.lookups import builtin_terminology, create_literal_table
from tests.support import collect_sorted_rows, table


@pytest.fixture
def dictionary(spark):
    terminology = builtin_terminology(spark)
    return build_dictionary(terminology["study_ct"], terminology["manual_map"])


def make_teae(usubjid, aeterm="RASH", actarm="Placebo", **overrides):
    return {
        "usubjid": usubjid,
        "aeterm": aeterm,
        "actarm": actarm,
        "trtemfl": "Y",
        **overrides,
    }


def create_subjects_df(spark, arm_sizes):
    rows = [
        {"usubjid": f"{arm}{n}", "actarm": arm}
        for arm in arm_sizes
        for n in range(arm_sizes[arm])
    ]
    return table(spark, "dm", rows)


class TestDisposition:
    @pytest.mark.parametrize(
        ("null_matches", "code_of_null"), [(False, None), (True, "LACK OF EFFICACY")]
    )
    def test_builtin_terminology(self, spark, dictionary, null_matches, code_of_null):
        expected = {
            "Dead": "DEATH",
            "Death": "DEATH",
            "Randomized": "RANDOMIZED",
            "Died": None,
            "dead": None,
            None: code_of_null,
        }
        raw_terms = create_literal_table(spark, zip(expected), "wording string")
        coded = map_terminology(raw_terms, "wording", dictionary, "code", null_matches)
        assert dict(collect_sorted_rows(coded, "wording", "code")) == expected

    @pytest.mark.parametrize(
        ("skip_day_zero", "day_before"), [(False, 0.0), (True, -1.0)]
    )
    def test_records_are_numbered_in_entry_order_after_dropping_empty_forms(
        self, spark, dictionary, skip_day_zero, day_before
    ):
        form = {"study": "PILOT01", "patnum": "7-1", "form": "DISC1"}
        forms = [
            form
            | {
                "it_dsdecod": "Completed",
                "instance": "Week 26",
                "it_dsstdat": "7-2-2014",
            },
            form | {"it_dsterm": "NA"},
            form
            | {
                "othersp": "Lab",
                "form": "X",
                "dsdtcol": "1-3-2014",
                "it_dsstdat": "1-1-2014",
            },
        ]
        dm = table(spark, "dm", [{"usubjid": "01-7-1", "rfstdtc": "2014-01-02"}])
        records = build_disposition_records(table(spark, "ds_raw", forms), dictionary)
        first, second = collect_sorted_rows(
            build_disposition(records, dm, skip_day_zero)
        )
        assert first[:7] == (
            "PILOT01",
            "DS",
            "01-7-1",
            1,
            None,
            "COMPLETED",
            "DISPOSITION EVENT",
        )
        assert first[7:] == (26.0, "Week 26", None, "2014-07-02", 182.0)
        assert second[3:7] == (2, "Lab", None, None)
        assert second[7:] == (None, None, "2014-01-03", "2014-01-01", day_before)


class TestSubjectLevel:
    def test_treatment_start_prefers_parseable_times_and_breaks_ties_by_entry_order(
        self, spark
    ):
        starts = [("a", "2014-03-01T08:30"), ("a", "2014-03-05"), ("a", "2014-02")]
        starts += [("b", "2014-03-01T"), ("b", "2014-03-01"), (None, "2014-03-01")]
        doses = [
            {"usubjid": usubjid, "exstdtc": dtc, "exdose": 1.0}
            for usubjid, dtc in starts
        ]
        ex = table(spark, "ex", doses)
        assert collect_sorted_rows(derive_treatment_start(ex)) == [
            ("a", 2, datetime(2014, 3, 5), "H"),
            ("b", 4, datetime(2014, 3, 1), None),
        ]

    def test_last_known_alive_uses_only_qualifying_records(self, spark):
        subject = {"usubjid": "a"}
        vs = [
            subject | {"vsdtc": "2014-01-05", "vsstresc": ""},
            subject | {"vsdtc": "2015-01-01"},
        ]
        ex = [
            subject | {"exstdtc": "2016-01-01", "exendtc": "2014-02-01", "exdose": 5.0},
            subject | {"exendtc": "2015-01-01", "exdose": 0.0, "extrt": "DRUG"},
        ]
        result = last_known_alive(
            table(spark, "vs", vs),
            table(spark, "adae", [subject | {"aestdtc": "2015-06"}]),
            create_literal_table(
                spark, [("a", "2014-02-01")], "usubjid string, dsstdtc string"
            ),
            table(spark, "ex", ex),
        )
        latest = date(2014, 2, 1)
        assert collect_sorted_rows(result) == [
            ("a", date(2014, 1, 5), None, latest, latest, latest, "DS")
        ]


class TestSafetyReport:
    def test_summary_counts_subjects_and_severity_distribution_counts_records(
        self, spark
    ):
        events = [
            *[make_teae("a", aesev="MILD")] * 3,
            make_teae("a", actarm="Unplanned"),
            make_teae("b", "COUGH"),
        ]
        adae = table(
            spark,
            "adae",
            [*events, make_teae("c", trtemfl="y"), make_teae(None, aesev="Mild")],
        )
        dm = create_subjects_df(
            spark, {"Placebo": 16, "Low": 4, "Screen Failure": 5, None: 1}
        )
        arms = {"placebo": "Placebo", "low": "Low", "unplanned": "Unplanned"}
        report = safety_report.build_summary_table(
            safety_report.teae_incidence(adae, dm), arms
        )
        assert report.collect() == [
            (None, "COUGH", "1 (6.2%)", "0 (0.0%)", "0 (0.0%)", "1 (5%)", 1),
            (None, "RASH", "1 (6.2%)", "0 (0.0%)", None, "1 (5%)", 2),
        ]
        assert collect_sorted_rows(safety_report.severity_distribution(adae)) == [
            ("Placebo", "MILD", "MILD", 1, 3),
            ("Placebo", "Mild", None, None, 1),
        ]

    def test_top_terms_breaks_ties_alphabetically(self, spark):
        events = [
            *(make_teae("a", term) for term in (None, "B", "A", "Z")),
            make_teae("b", "Z"),
        ]
        adae = table(spark, "adae", events)
        top_terms = safety_report.top_terms_with_ci(
            adae, create_subjects_df(spark, {"Placebo": 1}), k=2
        )
        assert collect_sorted_rows(top_terms) == [
            ("A", 1, 1, 1.0, pytest.approx(0.025), 1.0, 1),
            ("Z", 2, 1, 2.0, None, None, 2),
        ]


class TestCohorts:
    """Tests for question routing and cohort selection. The questions are synthetic."""

    def test_routing_uses_first_matching_keyword_rule(self, spark):
        expected = {
            "Who had events of Moderate severity": ("moderate", "AESEV", "MODERATE"),
            "Anyone with dizziness?": ("dizziness", "AETERM", "DIZZINESS"),
            "severe or mild headache": ("mild", "AESEV", "MILD"),
            "intensity of rash": ("intensity", "AESEV", "MODERATE"),
            "skin rash": ("skin", "AESOC", "SKIN AND SUBCUTANEOUS TISSUE DISORDERS"),
            "heartburn": ("heart", "AESOC", "CARDIAC DISORDERS"),
            "x" * 100_000 + "DIARRHEA?": ("diarrhea", "AETERM", "DIARRHOEA"),
            "serious events": (None, "AESEV", "MODERATE"),
            None: (None, "AESEV", "MODERATE"),
        }
        routed = route_questions(
            create_literal_table(spark, zip(expected), "question string")
        )
        assert {row[0]: row[1:] for row in routed.collect()} == expected

    def test_routing_accepts_custom_rules_and_fallback(self, spark):
        questions = create_literal_table(
            spark, [("a COUGH",), ("mild",)], "question string"
        )
        rules = [KeywordRule("Cough", "AETERM", "COUGH")]
        fallback = CohortFilter("AESER", "Y")
        assert collect_sorted_rows(route_questions(questions, rules, fallback)) == [
            ("a COUGH", "Cough", "AETERM", "COUGH"),
            ("mild", None, "AESER", "Y"),
        ]

    def test_rule_values_are_case_insensitive(self, spark):
        adae = table(spark, "adae", [make_teae("a", "COUGH")])
        answers = answer_questions(
            adae, ["any cough?"], [KeywordRule("cough", "AETERM", "Cough")]
        )
        assert collect_sorted_rows(answers, "filter_value", "n_subjects") == [
            ("COUGH", 1)
        ]

    def test_filters_match_full_values_case_insensitively_on_any_column(self, spark):
        events = [
            make_teae("a", "pruritus", trtemfl=None),
            make_teae("b", "SITE PRURITUS", aeser="y"),
        ]
        adae = table(
            spark,
            "adae",
            [*events, make_teae("c", "PRURITUS "), make_teae("a", "PRURITUS")],
        )
        filters = [CohortFilter("AETERM", "Pruritus"), CohortFilter("AESER", "Y")]
        assert collect_sorted_rows(get_cohort_members(adae, filters)) == [
            ("AESER", "Y", "b", 2),
            ("AETERM", "PRURITUS", "a", 1),
        ]

    def test_answers_list_first_subjects_in_order_of_appearance(self, spark):
        adae = table(
            spark, "adae", [make_teae(usubjid) for usubjid in ["NA", *"fefdcba"]]
        )
        answers = answer_questions(adae, ["rash?", "nausea?"])
        assert collect_sorted_rows(
            answers, "question_id", "n_subjects", "first_ids", "has_more"
        ) == [
            (1, 6, list("fedcb"), True),
            (2, 0, [], False),
        ]
