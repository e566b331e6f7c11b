"""Cohorts of subjects with an adverse event that matches a filter.

All events are included, treatment-emergent or not. Filters use case-insensitive exact matching.
Events are scanned once regardless of the number of questions, and each cohort is stored as rows
rather than as a single array.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import (
    FALLBACK_FILTER,
    FILTER_COLUMNS,
    KEYWORD_RULES,
    CohortFilter,
    KeywordRule,
)
from studyloom.functions.cells import format_id_preview
from studyloom.functions.columns import any_of, recode
from studyloom.operators.counting import count_records_by, count_subjects_by
from studyloom.operators.joins import can_broadcast, join_null_safe, lookup_join
from studyloom.operators.ordering import add_sequence_number
from studyloom.plans.routing import ROUTE_COLUMNS, route_per_column
from studyloom.sources.scratch import checkpoint_dataframe

FILTER_KEYS = CohortFilter._fields
PREVIEW_LENGTH = 5


def list_reachable_filters(
    rules: Sequence[KeywordRule] = KEYWORD_RULES,
    fallback: CohortFilter = FALLBACK_FILTER,
) -> list[CohortFilter]:
    """Return the distinct filters that a question can be routed to."""
    rule_filters = (
        CohortFilter(rule.target_column, rule.filter_value) for rule in rules
    )
    return list(dict.fromkeys([*rule_filters, fallback]))


def _unpivot_filter_columns(
    adae: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per event and target column, uppercasing values for filter matching."""
    normalised = adae.filter(F.isnotnull("usubjid")).select(
        F.struct("usubjid", *keep).alias("_event"),
        *(F.upper(column.lower()).alias(column) for column in columns),
    )
    return normalised.unpivot("_event", None, *FILTER_KEYS).select(
        *FILTER_KEYS, "_event.*"
    )


def _filter_to_struct(cohort_filter: CohortFilter) -> Column:
    return F.struct(
        F.lit(cohort_filter.target_column).alias("target_column"),
        F.lit(cohort_filter.filter_value.upper()).alias("filter_value"),
    )


def _filter_events(
    adae: DataFrame, filters: Sequence[CohortFilter], keep: Sequence[str] = ()
) -> DataFrame:
    values_by_column = {}
    for column, value in filters:
        values_by_column.setdefault(column, []).append(value.upper())
    matches_filter = any_of(
        (F.col("target_column") == column) & F.col("filter_value").isin(filter_values)
        for column, filter_values in values_by_column.items()
    )
    return _unpivot_filter_columns(
        adae, values_by_column or FILTER_COLUMNS, keep
    ).filter(matches_filter)


def get_cohort_subjects(adae: DataFrame, filters: Sequence[CohortFilter]) -> DataFrame:
    """Return one row per filter and matching subject. Does not require a ``row_id`` column."""
    return _filter_events(adae, filters).distinct()


def get_cohort_members(adae: DataFrame, filters: Sequence[CohortFilter]) -> DataFrame:
    """Return one row per filter and matching subject, with the earliest match as ``first_row_id``."""
    matches = _filter_events(adae, filters, keep=["row_id"])
    return matches.groupBy(*FILTER_KEYS, "usubjid").agg(
        F.min("row_id").alias("first_row_id")
    )


def count_cohort_members(members: DataFrame) -> DataFrame:
    """Return ``n_subjects`` for each non-empty cohort."""
    return count_records_by(members, FILTER_KEYS, "n_subjects")


def build_cohort_lists(members: DataFrame) -> DataFrame:
    """Number each cohort's members in first-seen order (``list_no``) and add the cohort size."""
    members = checkpoint_dataframe(members)
    numbered = add_sequence_number(members, FILTER_KEYS, ["first_row_id"], "list_no")
    # Safe to broadcast: the counts have at most one row per requested filter.
    return numbered.join(F.broadcast(count_cohort_members(members)), list(FILTER_KEYS))


def _collect_ordered_subjects(order_col: str) -> Column:
    """Aggregate a group's subject IDs into an array sorted by ``order_col``."""
    return F.sort_array(F.collect_list(F.struct(order_col, "usubjid")))["usubjid"]


def answer_questions(routed_questions: DataFrame, cohort_lists: DataFrame) -> DataFrame:
    """Return each routed question with its cohort size and a preview of the first subject IDs."""
    answers = (
        cohort_lists.filter(F.col("list_no") <= PREVIEW_LENGTH)
        .groupBy(*FILTER_KEYS, "n_subjects")
        .agg(_collect_ordered_subjects("list_no").alias("first_ids"))
    )
    n_subjects = F.coalesce("n_subjects", F.lit(0))
    # Safe to broadcast: the answers have at most one row per requested filter.
    return routed_questions.join(
        F.broadcast(answers), list(FILTER_KEYS), "left"
    ).select(
        "question_id",
        *ROUTE_COLUMNS,
        n_subjects.alias("n_subjects"),
        F.coalesce("first_ids", F.array()).alias("first_ids"),
        (n_subjects > PREVIEW_LENGTH).alias("has_more"),
    )


def site_cohort_members(
    adae: DataFrame, dm: DataFrame, filters: Sequence[CohortFilter]
) -> DataFrame:
    """Return one row per site, cohort and subject, numbered in first-seen order by ``list_no``.

    Unlike ``build_site_cohort_lists``, this avoids collecting a large site into a single task, so
    it scales to sites of any size.
    """
    keys = [*FILTER_KEYS, "studyid", "siteid"]
    sites = dm.select("usubjid", "studyid", "siteid")
    members = checkpoint_dataframe(
        get_cohort_members(adae, filters).join(sites, "usubjid")
    )
    numbered = add_sequence_number(members, keys, ["first_row_id"], "list_no")
    return numbered.select(*keys, "list_no", "usubjid")


def build_site_cohort_lists(
    adae: DataFrame, dm: DataFrame, filters: Sequence[CohortFilter]
) -> DataFrame:
    """List subject IDs per site and cohort in first-seen order, including empty cohorts."""
    keys = [*FILTER_KEYS, "studyid", "siteid"]
    cohort_lists = (
        get_cohort_members(adae, filters)
        .join(dm, "usubjid")
        .groupBy(*keys)
        .agg(_collect_ordered_subjects("first_row_id").alias("subject_ids"))
    )
    exploded_filters = F.inline(
        F.array_distinct(F.array(*map(_filter_to_struct, filters)))
    )
    site_filters = (
        dm.select("studyid", "siteid")
        .distinct()
        .select(exploded_filters, "studyid", "siteid")
    )
    subject_ids = F.coalesce("subject_ids", F.array())
    return join_null_safe(site_filters, cohort_lists, keys, "left").select(
        *keys,
        F.size(subject_ids).cast("long").alias("n_subjects"),
        subject_ids.alias("subject_ids"),
        format_id_preview(subject_ids, PREVIEW_LENGTH).alias("preview"),
    )


def count_filter_cohorts(validated_specs: DataFrame, adae: DataFrame) -> DataFrame:
    """Add ``n_subjects`` to the rows accepted by ``validate_filter_specs``."""
    matches = _unpivot_filter_columns(adae, FILTER_COLUMNS)
    requested_filters = validated_specs.select(*FILTER_KEYS)
    # Pre-filtering to the requested values is only worthwhile if it needs no extra shuffle.
    if can_broadcast(requested_filters):
        matches = matches.join(
            F.broadcast(requested_filters.distinct()), list(FILTER_KEYS), "semi"
        )
    cohort_sizes = count_subjects_by(matches, FILTER_KEYS)
    return lookup_join(validated_specs, cohort_sizes, FILTER_KEYS).withColumn(
        "n_subjects",
        F.when(F.col("status") == "ok", F.coalesce("n_subjects", F.lit(0))),
    )


def answer_compound_questions(
    questions: DataFrame, adae: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> DataFrame:
    """Count subjects with a single event matching all of a question's filters, e.g. "mild rash".

    Each filter combination the rules allow is counted once, so the size of the answer table is
    bounded by the rules alone. ``n_subjects`` is null for a question with no filters.
    """
    columns = [column.lower() for column in FILTER_COLUMNS]
    # For each column, an event matches a filter on its own value or the wildcard (null).
    combinations = adae.select(
        "usubjid", *(F.upper(column).alias(column) for column in columns)
    )
    for column in columns:
        values = [
            rule.filter_value for rule in rules if rule.target_column.lower() == column
        ]
        event_value = recode(column, {value.upper(): value for value in values}).cast(
            "string"
        )
        matching_values = F.array_distinct(F.array(event_value, F.lit(None)))
        combinations = combinations.withColumn(column, F.explode(matching_values))

    has_filter = F.coalesce(*columns).isNotNull()
    answers = count_subjects_by(combinations.filter(has_filter), columns)
    routed_questions = route_per_column(questions, rules)
    return join_null_safe(
        routed_questions, F.broadcast(answers), columns, "left"
    ).select(
        "question_id",
        *columns,
        F.when(has_filter, F.coalesce("n_subjects", F.lit(0))).alias("n_subjects"),
    )
