"""Tests for column expressions: identifiers, categories, flags and report cells."""

import csv
import io
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studyloom.functions import cells, clinical, columns
from studyloom.functions.csv_lines import split_csv_line
from tests.support import assert_evaluates_to, evaluate


def test_subject_id_uses_trailing_digits_of_study_id(spark):
    cases = {
        ("PILOT01", "701-1015"): "01-701-1015",
        ("A-2B-024", "7"): "024-7",
        ("ABC", "7"): "ABC-7",
        ("A1\n", "7"): "A1\n-7",
        ("A٣", "7"): "A٣-7",
        ("S01", None): None,
        (None, "7"): None,
    }
    assert_evaluates_to(
        spark, clinical.subject_id("a", "b"), "a string, b string", cases
    )


def test_first_non_missing_skips_null_and_na_but_not_empty_string(spark):
    cases = {("A", "B"): "A", ("NA", "B"): "B", (None, "NA"): None, ("", "B"): ""}
    assert_evaluates_to(
        spark, columns.first_non_missing(["a", "b"]), "a string, b string", cases
    )


def test_visit_number_is_null_for_unscheduled_visits(spark):
    cases = {
        "Baseline": 1.0,
        "Week 26": 26.0,
        "Week 2": None,
        "week 4": None,
        None: None,
    }
    assert_evaluates_to(spark, clinical.visit_number("visit"), "visit string", cases)
    custom_visit_number = clinical.visit_number("visit", {"Week 2": 2.5})
    assert_evaluates_to(
        spark, custom_visit_number, "visit string", {"Week 2": 2.5, "Baseline": None}
    )


def test_middle_age_band_has_inclusive_bounds(spark):
    cases = {
        17.9: ("<18", 1.0),
        18.0: ("18 - 50", 2.0),
        50.0: ("18 - 50", 2.0),
        50.5: (">50", 3.0),
        float("nan"): (None, None),
        None: (None, None),
    }
    band_and_code = F.struct(clinical.age_band("age"), clinical.age_band_code("age"))
    assert_evaluates_to(spark, band_and_code, "age double", cases)


def test_intent_to_treat_is_null_for_arm_without_code(spark):
    cases = {
        ("Placebo", "Pbo"): "Y",
        ("Screen Failure", "Scrnfail"): "N",
        ("", "Pbo"): "N",
        (None, None): "N",
        ("Placebo", None): None,
    }
    flag = clinical.population_flag(clinical.is_intent_to_treat())
    assert_evaluates_to(spark, flag, "arm string, armcd string", cases)


def test_zero_dose_is_valid_only_for_placebo(spark):
    cases = {
        (54.0, "DRUG"): True,
        (54.0, None): True,
        (0.0, "Placebo patch"): True,
        (0.0, "DRUG"): False,
        (0.0, None): False,
        (None, "PLACEBO"): False,
        (-1.0, "PLACEBO"): False,
    }
    is_valid = clinical.is_valid_dose().eqNullSafe(True)
    assert_evaluates_to(spark, is_valid, "exdose double, extrt string", cases)


def test_cells_show_one_decimal_unless_percentage_is_integer(spark):
    cases = {
        (6, 96): "6 (6.2%)",
        (18, 96): "18 (18.8%)",
        (18, 72): "18 (25%)",
        (3, 2000): "3 (0.2%)",
        (1, 10**12): "1 (0%)",
        (10**12, 1): "1000000000000 (100000000000000%)",
        (1, 0): None,
        (1, None): None,
    }
    cell = cells.format_count_percent("n", cells.percent("n", "denom"))
    assert_evaluates_to(spark, cell, "n bigint, denom bigint", cases)


def test_percentages_match_exact_fractions(spark):
    pairs = [(n, denom) for denom in (7, 16, 96, 400, 2000) for n in range(denom + 1)]
    cases = {
        (n, denom): float(round(Fraction(100 * n, denom), 1)) for n, denom in pairs
    }
    assert_evaluates_to(
        spark,
        cells.percent("n", "denom").cast("double"),
        "n bigint, denom bigint",
        cases,
    )


def test_parses_count_and_percent_from_cells(spark):
    cases = {
        "4 (25%)": (4, 25.0),
        "0 (0.0%)": (0, 0.0),
        "-": (None, None),
        None: (None, None),
    }
    count_and_percent = F.struct(
        cells.parse_cell_count("cell"), cells.parse_cell_percent("cell")
    )
    assert_evaluates_to(spark, count_and_percent, "cell string", cases)


def test_id_preview_adds_ellipsis_only_when_truncated(spark):
    id_lists = [[], list("abcde"), list("abcdef")]
    previews = evaluate(
        spark, cells.format_id_preview("ids"), "ids array<string>", id_lists
    )
    assert previews == ["", "a, b, c, d, e", "a, b, c, d, e..."]


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(st.text('aNA", \\\né'), min_size=3, max_size=3), min_size=20),
    st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_split_csv_line_parses_csv_writer_output(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    fields = evaluate(
        spark, split_csv_line("line", 3), "line string", map(to_csv_line, records)
    )
    assert fields == [
        [None if v in ("", "NA") else v for v in record] for record in records
    ]


def test_split_csv_line_handles_very_long_fields(spark):
    long_field = 'a"b,' * 50_000
    line = '1,"' + long_field.replace('"', '""') + '"'
    assert evaluate(
        spark, split_csv_line("line", 2), "line string", [line, line[:-1]]
    ) == [
        ["1", long_field],
        None,
    ]
