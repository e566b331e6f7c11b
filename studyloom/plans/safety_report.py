"""The safety report: a TEAE incidence table and the data for two figures.

Events are counted under the arm recorded on the event, even if the subject is missing from the
subject table. Denominators come from the subject table's safety population: a row count for each
arm and a distinct subject count overall.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.conventions import SEVERITY_LEVELS
from studyloom.functions.cells import (
    EMPTY_CELL,
    parse_cell_count,
    parse_cell_percent,
    format_count_percent,
    percent,
)
from studyloom.functions.columns import level_rank, quoted
from studyloom.functions.statistics import exact_binomial_interval
from studyloom.operators.counting import (
    attach_denominator,
    pivot_cells,
    count_records_by,
    subject_count_subquery,
    count_subjects_by,
    count_subjects_with_total,
)
from studyloom.operators.joins import lookup_join, union_all
from studyloom.operators.ordering import sort_and_number
from studyloom.plans.populations import (
    get_safety_population,
    teae_records,
    filter_teaes_with_subject,
)
from studyloom.sources.lookups import create_literal_table

REPORT_ROW_KEYS = ("aesoc", "aeterm")
TOTAL_TITLE = "Total"


def teae_incidence(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count subjects with a TEAE per organ class, term and arm, and across arms (``is_total``).

    ``pct`` is rounded half to even to one decimal, and null for an arm without subjects.
    """
    population = get_safety_population(subjects)
    counts = count_subjects_with_total(filter_teaes_with_subject(adae), REPORT_ROW_KEYS)
    total_denominator = F.nullif(subject_count_subquery(population), F.lit(0))
    return (
        attach_denominator(counts, population, ["actarm"])
        .withColumn(
            "denom",
            F.when(F.col("is_total"), total_denominator).otherwise(F.col("denom")),
        )
        .withColumn("pct", percent("n_subjects", "denom").cast("double"))
    )


def add_formatted_cells(incidence: DataFrame) -> DataFrame:
    """Add a formatted ``cell``, such as ``18 (25%)``, or null if there is no denominator."""
    cell = format_count_percent("n_subjects", percent("n_subjects", "denom"))
    return incidence.withColumn("cell", cell)


def build_summary_table(
    incidence: DataFrame, arm_columns: Mapping[str, str | None]
) -> DataFrame:
    """Pivot ``teae_incidence`` output into ``n (p%)`` cells, most frequent term first.

    ``arm_columns`` maps each column title to its arm. ``Total`` and ``row_no`` are appended.
    """
    titles = [*arm_columns, TOTAL_TITLE]
    pivot_keys = [*((False, arm) for arm in arm_columns.values()), (True, None)]
    column_positions = create_literal_table(
        incidence.sparkSession,
        ((*key, position) for position, key in enumerate(pivot_keys)),
        "is_total boolean, actarm string, position int",
    )
    joined = lookup_join(
        incidence, column_positions, ["is_total", "actarm"], "inner", null_matches=True
    )
    pivoted = (
        add_formatted_cells(joined)
        .groupBy(*REPORT_ROW_KEYS)
        .agg(
            pivot_cells("position", "cell", len(titles), fill=EMPTY_CELL).alias(
                "cells"
            ),
            F.max(F.when(F.col("is_total"), F.col("n_subjects"))).alias("n_total"),
        )
    )
    sort_order = [
        F.desc("n_total"),
        *(F.asc_nulls_last(name) for name in REPORT_ROW_KEYS),
    ]
    cell_exprs = (f"cells[{position}]" for position in range(len(titles)))
    numbered = sort_and_number(pivoted, sort_order, "row_no")
    return numbered.selectExpr(*REPORT_ROW_KEYS, *cell_exprs, "row_no").toDF(
        *REPORT_ROW_KEYS, *titles, "row_no"
    )


def parse_report_cells(report: DataFrame) -> DataFrame:
    """Unpivot a report to one row per cell and parse each cell's count and percentage."""
    cell_columns = [
        quoted(name)
        for name in report.columns
        if name not in (*REPORT_ROW_KEYS, "row_no")
    ]
    cells = report.unpivot(list(REPORT_ROW_KEYS), cell_columns, "report_column", "cell")
    return cells.withColumns(
        {"n": parse_cell_count("cell"), "pct": parse_cell_percent("cell")}
    )


def severity_distribution(
    adae: DataFrame, levels: Sequence[str] = SEVERITY_LEVELS
) -> DataFrame:
    """Count TEAE records, not subjects, per arm and recorded severity for a stacked bar chart.

    A severity outside ``levels`` keeps its own row, with a null label and rank.
    """
    events_with_severity = teae_records(adae).filter(F.isnotnull("aesev"))
    rank = level_rank("aesev", levels)
    return count_records_by(
        events_with_severity, ["actarm", "aesev"], "n_events"
    ).select(
        "actarm",
        F.col("aesev").alias("recorded_aesev"),
        F.when(rank.isNotNull(), F.col("aesev")).alias("aesev"),
        rank.cast("long").alias("severity_rank"),
        "n_events",
    )


def top_terms_with_ci(
    adae: DataFrame, subjects: DataFrame, k: int = 10, confidence_level: float = 0.95
) -> DataFrame:
    """Return the top ``k`` terms by subject count, with exact binomial confidence intervals.

    ``level_rank`` is the term's position on the forest plot's axis, least frequent first.
    """
    term_order = F.asc_nulls_last("aeterm")
    top_terms = (
        count_subjects_by(filter_teaes_with_subject(adae), ["aeterm"], "n")
        .orderBy(F.desc("n"), term_order)
        .limit(k)
        .withColumn("denom", subject_count_subquery(get_safety_population(subjects)))
    )
    ci_low, ci_high = exact_binomial_interval("n", "denom", confidence_level)
    return top_terms.withColumns(
        {
            "pct": F.try_divide("n", "denom"),
            "ci_low": ci_low,
            "ci_high": ci_high,
            "level_rank": F.row_number().over(Window.orderBy("n", term_order)),
        }
    )


def summarise_report_inputs(adae: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return the report's TEAE record count and its per-arm and overall denominators."""
    population = get_safety_population(subjects)
    metrics = {
        "teae_records": count_records_by(teae_records(adae), [], "n"),
        "population": count_subjects_by(population, [], "n"),
        "arm_size": count_records_by(population, ["actarm"], "n"),
    }
    labelled = (
        counts.withColumn("metric", F.lit(name)) for name, counts in metrics.items()
    )
    return union_all(labelled, allow_missing_columns=True).select(
        "metric", "actarm", "n"
    )
