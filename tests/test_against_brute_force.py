"""Test queries that cannot be expressed in SQL against plain Python on the same input."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from studyloom.functions.cells import EMPTY_CELL
from studyloom.plans import co_occurrence, sketches, spelling
from studyloom.plans.routing import validate_filter_specs
from studyloom.plans.safety_report import parse_report_cells
from studyloom.queries import cohorts, intake, listings, safety
from studyloom.queries.statements import build_sql_statement
from studyloom.sources.domains import load_domain
from studyloom.sources.lookups import create_literal_table
from tests.support import assert_same_rows, read_records, run_sql, table


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def expected_clusters(terms):
    term_counts = Counter(term for term in terms if term is not None)
    normalised_counts = Counter(
        term.upper().strip(" ") for term in term_counts.elements()
    )
    clusters = {normalised: {normalised} for normalised in normalised_counts}
    for left, right in combinations(normalised_counts, 2):
        if is_one_edit_apart(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    for term, n_records in term_counts.items():
        normalised = term.upper().strip(" ")
        canonical_term = min(
            clusters[normalised],
            key=lambda member: (-normalised_counts[member], member),
        )
        yield term, n_records, normalised, canonical_term, len(clusters[normalised])


def test_spelling_clusters(spark, any_data_dir):
    terms = [row["aeterm"] for row in read_records(any_data_dir, "adae")]
    clusters = intake.term_spelling_clusters(spark, any_data_dir)
    assert_same_rows(clusters.collect(), expected_clusters(terms))


@pytest.mark.usefixtures("as_if_large")
def test_spelling_clusters_of_long_and_repetitive_texts(spark):
    # The terms are synthetic: random characters with edits at random positions.
    rng = random.Random(2)
    terms = ["", " ", "ß", "SS"]
    for length in [*range(1, 12), 31, 32, 33, 63, 64, 65, 127, 128, 129, 700, 3000]:
        text = "".join(rng.choices("AAB\U0001f912", k=length))
        for _ in range(7):
            if rng.random() < 0.75:
                terms.append(text)
            position = rng.choice(
                [0, len(text) // 2, len(text) - 1, rng.randrange(len(text) + 1)]
            )
            text = (
                text[:position]
                + rng.choice(["", "A", "É"])
                + text[position + rng.randrange(2) :]
            )
    adae = table(spark, "adae", [{"aeterm": term} for term in terms])
    assert_same_rows(
        spelling.cluster_term_spellings(adae).collect(), expected_clusters(terms)
    )


def parse_saved_filter(spec_json):
    """Parse a saved filter with Python's JSON parser and return its status, column and value."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        spec = json.loads(spec_json or "", parse_constant=reject_constant)
    except ValueError:
        spec = None
    if not isinstance(spec, dict):
        return "not_json", None, None
    column = spec.get("target_column")
    value = spec.get("filter_value")
    if not (isinstance(column, str) and isinstance(value, str)):
        return "incomplete", None, None
    if column not in ("AESEV", "AETERM", "AESOC"):
        return "unknown_column", None, None
    return "ok", column, value.upper()


def test_saved_filters(spark, any_data_dir):
    subjects_by_filter = defaultdict(set)
    for event in read_records(any_data_dir, "adae"):
        for column in ("aesev", "aeterm", "aesoc"):
            if None not in (event["usubjid"], event[column]):
                subjects_by_filter[column.upper(), event[column].upper()].add(
                    event["usubjid"]
                )
    expected = []
    for spec in read_records(any_data_dir, "filter_specs"):
        status, column, value = parse_saved_filter(spec["spec_json"])
        n_subjects = len(subjects_by_filter[column, value]) if status == "ok" else None
        expected.append((spec["spec_id"], status, column, value, n_subjects))
    assert_same_rows(cohorts.run_filter_specs(spark, any_data_dir).collect(), expected)


def test_malformed_filter_validation_matches_strict_json_parser(spark):
    # The filters are synthetic and are fuzzed with edits at random positions.
    seed_specs = [
        '{"target_column":"AESEV","filter_value":"x"}',
        '{"filter_value":["a",{"b":1,"b":[2]},null],"target_column":"AESEV"}',
        '{"target_column":{"a":[1e999]},"z":"\\u00e9","filter_value":"","target_column":"AESOC"}',
        '{"filter_value":"x","target_column":"AESEV","filter_value":{"a":1,"a":2}}',
        '{"end_mark":[1,{"a":"b"}],"filter_value":"x","target_column":"AESEV"}',
    ]
    rng, texts = random.Random(4), set(seed_specs)
    for text in seed_specs * 1000:
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"{}[],:\"\\ \t\n\0\f1-.a'/"])
            text = text[:position] + replacement + text[position + rng.randrange(2) :]
        texts.add(text)
    validated = validate_filter_specs(
        create_literal_table(spark, zip(texts), "spec_json string")
    )
    assert_same_rows(
        validated.collect(), [(text, *parse_saved_filter(text)) for text in texts]
    )


def test_tiling_does_not_change_term_pair_counts(spark, awkward_dir):
    pairs = co_occurrence.term_pairs(
        load_domain(spark, awkward_dir, "adae"), tile_terms=2
    )
    assert_same_rows(
        pairs.collect(), run_sql(awkward_dir, build_sql_statement("term_pairs"))[1]
    )


def test_all_arms_report_matches_long_format_incidence(spark, programme_dir):
    _, long_format_rows = run_sql(
        programme_dir, build_sql_statement("teae_incidence_long")
    )
    expected = [
        (
            aesoc,
            aeterm,
            "Total" if is_total else arm or "NA",
            None if pct is None else n,
            pct,
        )
        for aesoc, aeterm, arm, is_total, n, _, pct in long_format_rows
    ]
    cells = parse_report_cells(safety.teae_summary_all_arms(spark, programme_dir))
    non_empty_cells = cells.filter(~F.col("cell").eqNullSafe(EMPTY_CELL)).drop("cell")
    assert_same_rows(non_empty_cells.collect(), expected)


def is_valid_date(text):
    try:
        return date.fromisoformat(text[:10]).isoformat() == text[:10]
    except (TypeError, ValueError):
        return False


def test_estimated_subject_counts(spark, any_data_dir):
    subjects = defaultdict(list)
    for row in read_records(any_data_dir, "adae"):
        if (
            row["trtemfl"] == "Y"
            and row["usubjid"] is not None
            and is_valid_date(row["aestdtc"])
        ):
            for period in (row["aestdtc"][:7], row["aestdtc"][:4], "all"):
                subjects[row["aesoc"], period].append(row["usubjid"])
    estimates = safety.approx_subject_counts(spark, any_data_dir).collect()
    event_counts = [(*key, len(ids)) for key, ids in subjects.items()]
    assert_same_rows([row[:3] for row in estimates], event_counts)
    for row in estimates:
        assert row.approx_subjects == pytest.approx(
            len(set(subjects[row[:2]])), rel=0.05, abs=2
        )


def assert_overlaps_are_close(overlaps, subjects_by_class):
    assert sorted(row[:2] for row in overlaps) == list(
        combinations(sorted(subjects_by_class), 2)
    )
    for class_a, class_b, union_size, intersection_size in overlaps:
        subjects_a = subjects_by_class[class_a]
        subjects_b = subjects_by_class[class_b]
        tolerance = max(2, 0.05 * len(subjects_a | subjects_b))
        assert abs(union_size - len(subjects_a | subjects_b)) <= tolerance
        assert (
            abs(intersection_size - len(subjects_a & subjects_b)) <= tolerance
            and intersection_size >= 0
        )


def test_estimated_cohort_overlaps(spark, any_data_dir):
    subjects_by_class = defaultdict(set)
    for row in read_records(any_data_dir, "adae"):
        if None not in (row["usubjid"], row["aesoc"]):
            subjects_by_class[row["aesoc"].upper()].add(row["usubjid"])
    assert_overlaps_are_close(
        safety.approx_cohort_overlap(spark, any_data_dir).collect(), subjects_by_class
    )


def test_sketches_are_compact_and_accurate_for_large_cohorts(spark):
    subjects_by_class = {
        "A": range(300_000),
        "B": range(200_000, 450_000),
        "C": range(-50, 0),
    }
    cohort_a, cohort_b, cohort_c = (
        spark.range(ids.start, ids.stop).withColumn("aesoc", F.lit(name))
        for name, ids in subjects_by_class.items()
    )
    adae = (
        cohort_a.union(cohort_b)
        .union(cohort_c)
        .selectExpr(
            "string(id) AS usubjid",
            "aesoc",
            "'Y' AS trtemfl",
            "explode(array('2022-12-01', '2023-01-01')) AS aestdtc",
        )
    )
    overlaps = sketches.estimate_cohort_overlap(adae).collect()
    assert_overlaps_are_close(
        overlaps, {name: set(ids) for name, ids in subjects_by_class.items()}
    )

    monthly_sketches = sketches.build_monthly_subject_sketches(adae)
    assert all(len(row.subjects) < 20_000 for row in monthly_sketches.collect())
    for row in sketches.roll_up_sketches(monthly_sketches).collect():
        assert row.approx_subjects == pytest.approx(
            len(subjects_by_class[row.aesoc]), rel=0.05
        )


def test_estimated_percentiles(spark, any_data_dir):
    values = defaultdict(list)
    for row in read_records(any_data_dir, "vs"):
        if row["vsstresn"] is not None and abs(row["vsstresn"]) < float("inf"):
            values[row["vstestcd"], row["visit"]].append(row["vsstresn"])
    estimates = listings.approx_vital_percentiles(spark, any_data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*key, len(v)) for key, v in values.items()]
    )
    for row in estimates:
        sorted_values = sorted(values[row[:2]])
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in sorted_values
            assert (
                bisect_left(sorted_values, row[name]) <= (quantile + 0.002) * row.n + 1
            )
            assert (
                bisect_right(sorted_values, row[name]) >= (quantile - 0.002) * row.n - 1
            )
