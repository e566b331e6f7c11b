"""Map free-text questions to adverse event filters using ordered keyword rules.

The rules are inlined in the query plan, so routing needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.conventions import (
    FALLBACK_FILTER,
    FILTER_COLUMNS,
    KEYWORD_RULES,
    CohortFilter,
    KeywordRule,
)
from studyloom.functions.columns import assign_category
from studyloom.functions.filter_specs import parse_filter_spec

ROUTE_COLUMNS = ("matched_keyword", "target_column", "filter_value")


def _contains_keyword(rule: KeywordRule) -> Column:
    return F.col("_lower_case").contains(rule.keyword.lower())


def route_questions(
    questions: DataFrame,
    rules: Sequence[KeywordRule] = KEYWORD_RULES,
    fallback: CohortFilter = FALLBACK_FILTER,
) -> DataFrame:
    """Add ``matched_keyword``, ``target_column`` and ``filter_value``. Supports streaming input.

    The first rule whose keyword is a substring of the question applies, even inside a word.
    If no rule matches, the fallback applies and ``matched_keyword`` is null. Filter values are
    upper-cased for consistency with cohorts.
    """
    routes = [
        (keyword, column, value.upper())
        for keyword, column, value in (*rules, (None, *fallback))
    ]
    route_index = assign_category(
        ((_contains_keyword(rule), index) for index, rule in enumerate(rules)),
        default=len(rules),
    )
    route_exprs = {
        name: F.get(F.lit(list(values)).cast("array<string>"), "_route_no")
        for name, values in zip(ROUTE_COLUMNS, zip(*routes, strict=True), strict=True)
    }
    return (
        questions.withColumn("_lower_case", F.lower("question"))
        .withColumn("_route_no", route_index)
        .withColumns(route_exprs)
        .drop("_lower_case", "_route_no")
    )


def route_per_column(
    questions: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> DataFrame:
    """Add ``aesev``, ``aesoc`` and ``aeterm``, each from its first matching rule, or null."""
    route_exprs = {
        column.lower(): assign_category(
            (_contains_keyword(rule), rule.filter_value)
            for rule in rules
            if rule.target_column == column
        ).cast("string")
        for column in FILTER_COLUMNS
    }
    lowercased = questions.withColumn("_lower_case", F.lower("question"))
    return lowercased.withColumns(route_exprs).drop("_lower_case")


def audit_routing(
    questions: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES
) -> DataFrame:
    """Compute agreement with the manually reviewed filters for each keyword and the fallback."""
    is_reviewed = F.isnotnull("reviewed_column") & F.isnotnull("reviewed_value")
    matches_review = (F.col("reviewed_column") == F.col("target_column")) & (
        F.col("reviewed_value") == F.col("filter_value")
    )
    return (
        route_questions(questions, rules)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("n_questions"),
            F.count_if(is_reviewed).alias("n_reviewed"),
            F.count_if(matches_review).alias("n_agreed"),
        )
        .withColumn("agreement", F.try_divide("n_agreed", "n_reviewed"))
    )


def validate_filter_specs(
    specs: DataFrame, json_column: str = "spec_json"
) -> DataFrame:
    """Add each JSON filter's ``status`` and, where it is ``ok``, its column and upper-cased value.

    The other statuses are ``not_json``, ``incomplete`` and ``unknown_column``.
    """
    spec = F.col("_spec")
    target = spec["target_column"]
    value = spec["filter_value"]
    status = assign_category(
        [
            (spec.isNull(), "not_json"),
            (target.isNull() | value.isNull(), "incomplete"),
            (~target.isin(*FILTER_COLUMNS), "unknown_column"),
        ],
        default="ok",
    )
    is_valid = F.col("status") == "ok"
    return (
        specs.withColumn("_spec", parse_filter_spec(json_column))
        .withColumn("status", status)
        .withColumn("target_column", F.when(is_valid, target))
        .withColumn("filter_value", F.when(is_valid, F.upper(value)))
        .drop("_spec")
    )
