"""Cohort jobs that answer a table of questions and run saved filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.concurrency import run_concurrently
from studyloom.conventions import KEYWORD_RULES, CohortFilter, KeywordRule
from studyloom.functions.columns import is_non_missing
from studyloom.functions.filter_specs import filter_spec_json
from studyloom.plans import cohorts as plans
from studyloom.plans.routing import (
    ROUTE_COLUMNS,
    route_questions,
    validate_filter_specs,
)
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.scratch import materialise_to_parquet
from studyloom.sources.stored import CsvTable, StoredTable

INPUTS = ("questions", "adae")
# Required event columns. All other input columns are optional.
EVENT_COLUMNS = ("row_id", "usubjid", "aesev", "aesoc", "aeterm")
EXPORT = "adae_csv"
FILTERS = "question_filters"
LISTS = "cohort_lists"
ANSWERS = "answers"
SPEC_COUNTS = "filter_spec_counts"
REJECTED_SPECS = "filter_specs_quarantine"


def build_question_filters(
    questions: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> DataFrame:
    """Return each question's filter, both as columns and as JSON."""
    routed = route_questions(questions, rules)
    return routed.select(
        "question_id", *ROUTE_COLUMNS, filter_spec_json().alias("spec_json")
    )


def run(
    domains: Domains, output: Folder, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> DataFrame:
    """Publish each question's filter and answer, and the full list for each requested cohort.

    Answers are computed from a CSV export of the events, which is published alongside them for
    verification. The export treats empty and ``NA`` subject ids as missing.
    """
    questions, adae = domains.load_with(
        questions=("question_id", "question"), adae=EVENT_COLUMNS
    )
    exported, routed = run_concurrently(
        domains.spark,
        lambda: CsvTable(output / EXPORT).replace(adae),
        lambda: StoredTable(output / FILTERS).replace(
            build_question_filters(questions, rules)
        ),
    )
    cohort_lists = StoredTable(output / LISTS).replace(
        _build_requested_cohort_lists(routed, exported)
    )
    return StoredTable(output / ANSWERS).replace(
        plans.answer_questions(routed, cohort_lists)
    )


def answer_questions(
    adae: DataFrame,
    questions: Sequence[str],
    rules: Sequence[KeywordRule] = KEYWORD_RULES,
) -> DataFrame:
    """Answer ad hoc questions, assigning each a sequential ``question_id`` starting at 1."""
    schema = "question_id bigint, question string"
    questions_df = create_literal_table(
        adae.sparkSession, enumerate(questions, 1), schema
    )
    routed = route_questions(questions_df, rules)
    cohort_lists = _build_requested_cohort_lists(
        routed, adae.filter(is_non_missing("usubjid"))
    )
    return plans.answer_questions(routed, cohort_lists)


def _build_requested_cohort_lists(routed: DataFrame, adae: DataFrame) -> DataFrame:
    # Safe to collect: there is at most one filter per rule, plus the fallback.
    filters = [
        CohortFilter(*row)
        for row in routed.select(*plans.FILTER_KEYS).distinct().collect()
    ]
    return plans.build_cohort_lists(plans.get_cohort_members(adae, filters))


def run_filter_specs(domains: Domains, output: Folder) -> DataFrame:
    """Publish the cohort size for each saved JSON filter and quarantine invalid filters."""
    specs, adae = domains.load_with(
        filter_specs=("spec_id", "spec_json"), adae=EVENT_COLUMNS
    )
    validated = materialise_to_parquet(
        validate_filter_specs(specs), "validated-filters"
    )
    counts = plans.count_filter_cohorts(validated, adae).select(
        "spec_id", "status", *plans.FILTER_KEYS, "n_subjects"
    )
    rejected = validated.filter(F.col("status") != "ok").select(
        *specs.columns, "status"
    )
    published, _ = run_concurrently(
        domains.spark,
        lambda: StoredTable(output / SPEC_COUNTS).replace(counts),
        lambda: StoredTable(output / REJECTED_SPECS).replace(rejected),
    )
    return published
