"""Tests for parsing date strings. The malformed values are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from studyloom.functions import dates
from tests.support import assert_evaluates_to


@pytest.fixture(params=["true", "false"], autouse=True)
def in_either_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_dtc_to_date_parses_only_valid_complete_dates(spark):
    cases = {
        "2014-03-01": date(2014, 3, 1),
        "2014-03-01T08:30": date(2014, 3, 1),
        "2024-02-29 and more": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "2023-02-29": None,
        "2014-03": None,
        "2014": None,
        "2014---15T08:00": None,
        "2014-3-1  ": None,
        " 2014-03-01": None,
        "0000-01-01": None,
        "": None,
        None: None,
    }
    assert_evaluates_to(spark, dates.dtc_to_date("text"), "text string", cases)


def test_dtc_to_date_rejects_malformed_dates_despite_lenient_cast(spark):
    def parse_strict(text):
        try:
            return date.fromisoformat(re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0])
        except (TypeError, ValueError):
            return None

    def generate_mutations(text):
        replacements = ["", *"0-+ T\té"]
        return {
            text[:i] + char + text[i + 1 :]
            for i in range(len(text))
            for char in replacements
        }

    texts = {
        text
        for mutated in generate_mutations("2023-11-17")
        for text in generate_mutations(mutated)
    }
    assert_evaluates_to(
        spark,
        dates.dtc_to_date("text"),
        "text string",
        {t: parse_strict(t) for t in texts},
    )


def test_to_iso_date_parses_month_day_year_and_ignores_trailing_text(spark):
    cases = {
        "01-02-2014": "2014-01-02",
        "1-2-2014": "2014-01-02",
        "01-02-2014 by\nphone": "2014-01-02",
        "01-02-20145": "2014-01-02",
        "01-02-0999": "0999-01-02",
        "02-30-2014": None,
        "13-01-2014": None,
        "1-2-14": None,
        "2014-01-02": None,
        "01/02/2014": None,
        None: None,
    }
    assert_evaluates_to(spark, dates.to_iso_date("text"), "text string", cases)


def test_time_is_imputed_only_when_entirely_missing(spark):
    cases = {
        "2014-03-01": (datetime(2014, 3, 1), "H"),
        "2014-03-01T": (datetime(2014, 3, 1), None),
        "2014-03-01T08:30:15": (datetime(2014, 3, 1, 8, 30, 15), None),
        "2014-03-01 08:30:15.9+02:00": (datetime(2014, 3, 1, 8, 30, 15), None),
        "2014-03-01T08:30": (None, None),
        "2014-03-01T24:00:00": (None, None),
        "2014-02-30": (None, "H"),
        # This time falls in a daylight saving time gap in the session time zone.
        "2014-03-09T02:30:00": (datetime(2014, 3, 9, 2, 30), None),
        None: (None, None),
    }
    datetime_and_flag = F.struct(
        dates.impute_datetime("text"), dates.time_imputation_flag("text")
    )
    assert_evaluates_to(spark, datetime_and_flag, "text string", cases)


def test_classify_dtc_assigns_one_category_per_value(spark):
    cases = {
        None: "missing",
        "NA": "missing",
        "2023-04": "short",
        "not recorded": "unreadable",
        "2023-04-07T": "date_only",
        "2023-04-07T08:42:10.5": "datetime",
        "2023-04-07T08:42": "unusable_time",
    }
    assert_evaluates_to(spark, dates.classify_dtc("text"), "text string", cases)


def test_study_day_with_and_without_day_zero(spark):
    start = date(2014, 1, 2)
    cases = {
        (start, start): (1, 1),
        (date(2014, 7, 2), start): (182, 182),
        (date(2014, 1, 1), start): (0, -1),
        (start, None): (None, None),
    }
    study_days = F.struct(
        *(dates.study_day("day", "start", skip_zero) for skip_zero in (False, True))
    )
    assert_evaluates_to(spark, study_days, "day date, start date", cases)
