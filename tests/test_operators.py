"""Tests for the generic operators: correctness against brute force, and handling of skewed keys."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from studyloom.operators import counting
from studyloom.operators.clustering import connected_components
from studyloom.operators.intervals import (
    as_of_join,
    summarise_interval_coverage,
    merge_intervals,
)
from studyloom.operators.joins import bloom_prefilter, expand_grid, lookup_join
from studyloom.operators.ordering import (
    get_first_records,
    get_last_records,
    add_running_total,
    add_sequence_number,
    sort_and_number,
    top_k,
)
from studyloom.operators.skew import GROUP_ROWS_SETTING
from studyloom.sources.lookups import create_literal_table
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    collect_sorted_rows,
    sum_operator_metric,
)


@pytest.fixture
def rng():
    return random.Random(1)


def generate_date_ranges(rng, count):
    """Yield random (group, start, end) ranges around the epoch, where day numbers change sign."""
    for _ in range(count):
        start = date(1969, 6, 1) + timedelta(rng.randrange(500))
        yield rng.randrange(12), start, start + timedelta(
            rng.choice([0, 1, 9, 62, 63, 64, 140])
        )


def inclusive_date_range(start, end):
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


@pytest.mark.usefixtures("as_if_large")
class TestNumbering:
    @pytest.fixture
    def rows(self, rng):
        return [
            (rng.choice(["a", "a", "", None]), n)
            for n in rng.sample(range(-500, 500), 400)
        ]

    @staticmethod
    def totals(rows, get_amount=lambda position: 1):
        running_totals = Counter()
        for group, position in rows:
            running_totals[group] += get_amount(position)
            yield group, position, running_totals[group]

    @pytest.mark.parametrize(
        "task_rows", ["1", "150", "400"], ids=["all", "one", "none"]
    )
    def test_sequence_numbers_are_independent_of_group_splitting(
        self, spark, configure, rows, task_rows
    ):
        configure(GROUP_ROWS_SETTING, task_rows)
        df = create_literal_table(spark, rows, "g string, position bigint")
        numbered_df = add_sequence_number(df, ["g"], ["position"], "number")
        assert_same_rows(
            numbered_df.collect(), self.totals(sorted(rows, key=lambda row: row[1]))
        )

    def test_handles_thousands_of_large_groups(self, spark):
        df = spark.range(15_000).withColumn("g", F.col("id") % 3_000)
        numbered_df = add_sequence_number(df, ["g"], ["id"], "number")
        assert collect_sorted_rows(numbered_df, "id", "number") == [
            (n, n // 3_000 + 1) for n in range(15_000)
        ]

    def test_running_total_supports_descending_order(self, spark, rows):
        df = create_literal_table(spark, rows, "g string, position bigint")
        totals_df = add_running_total(
            df, ["g"], [F.desc("position")], "position", "total"
        )
        assert_same_rows(
            totals_df.collect(), self.totals(sorted(rows, key=lambda row: -row[1]), int)
        )

    def test_global_ranking_is_distributed_across_partitions(self, spark):
        ranked_df = sort_and_number(spark.range(20_000), [F.desc("id")], "rank")
        rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
        assert [row[:2] for row in rows] == [
            (20_000 - rank, rank) for rank in range(1, 20_001)
        ]
        assert max(Counter(row.task for row in rows).values()) < 5_000

    def test_large_group_ranking_is_distributed_across_partitions(self, spark):
        df = spark.range(20_000).selectExpr(
            "id", "'a' AS g", "id * id * id AS sparse_id"
        )
        ranked_df = add_sequence_number(df, ["g"], ["sparse_id"], "rank")
        rows = ranked_df.withColumn("task", F.spark_partition_id()).collect()
        assert all(row.rank == row.id + 1 for row in rows)
        assert max(Counter(row.task for row in rows).values()) < 10_000


@pytest.mark.usefixtures("as_if_large")
def test_numbering_and_salting_are_stable_after_executor_loss(spark):
    df = spark.range(0, 6_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    numbered_df = add_sequence_number(
        sort_and_number(df, [F.desc("id")], "rank"), ["key"], ["id"], "n"
    )
    result = lookup_join(numbered_df, spark.range(6_000).toDF("key"), ["key"], "inner")
    rows_before = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == rows_before and len(rows_before) == 6_000


def test_top_k_keeps_no_extra_rows_for_ties(spark):
    rows = [("a", 1, "x"), ("a", 1, "y"), (None, 0, "z")]
    df = create_literal_table(spark, rows, "g string, n int, t string")
    order_by = [F.desc("n"), "t"]
    assert collect_sorted_rows(top_k(df, 1, order_by, "rank")) == [("a", 1, "x", 1)]
    per_group_df = top_k(df, 1, order_by, "rank", by=["g"])
    assert collect_sorted_rows(per_group_df) == [(None, 0, "z", 1), ("a", 1, "x", 1)]
    assert "WindowGroupLimit" in get_physical_plan(per_group_df)


def test_first_and_last_records_prefer_non_null_sort_keys(spark):
    rows = zip("aaaabb", [None, 5, 5, None, None, None], range(1, 7))
    df = create_literal_table(spark, rows, "g string, day int, id int")
    assert collect_sorted_rows(get_first_records(df, ["g"], ["day", "id"])) == [
        ("a", 5, 2),
        ("b", None, 5),
    ]
    assert collect_sorted_rows(get_last_records(df, ["g"], ["day", "id"])) == [
        ("a", 5, 3),
        ("b", None, 6),
    ]


class TestLookupJoin:
    @pytest.fixture
    def rows(self, spark):
        """Return a skewed DataFrame: a third of the keys are 0 and another third are null."""
        key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
        return spark.range(0, 9_000, numPartitions=16).select(key.alias("key"), "id")

    @pytest.fixture
    def lookup(self, spark):
        return spark.range(5_000).selectExpr("int(id) AS key", "-id AS value")

    def test_small_lookup_is_broadcast(self, rows, lookup):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(rows, lookup, ["key"])
        )

    @pytest.mark.usefixtures("as_if_large")
    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_salted_join_matches_unsalted_join(self, rows, lookup, how):
        salted_df = lookup_join(rows, lookup, ["key"], how)
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            rows.join(lookup, "key", how)
        )

    @pytest.mark.usefixtures("as_if_large")
    def test_skewed_keys_are_distributed_across_partitions(self, rows, lookup):
        joined_df = lookup_join(rows, lookup, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        partitions_by_key = defaultdict(set)
        for row in joined_df.collect():
            partitions_by_key[row.key].add(row.task)
        assert len(partitions_by_key[0]) >= 4 and len(partitions_by_key[None]) >= 4

    @pytest.mark.usefixtures("as_if_large")
    def test_skips_salting_without_skewed_keys(self, rows, lookup):
        assert "_salt" not in get_physical_plan(
            lookup_join(rows.filter("key > 0"), lookup, ["key"])
        )


def test_as_of_join_matches_latest_entry_on_or_before_date(spark, rng):
    def generate_dated_rows(count):
        days = [*inclusive_date_range(date(2023, 1, 1), date(2023, 1, 20)), None]
        return [
            (rng.choice([1, 2, 3, None]), rng.choice(days), row_id)
            for row_id in range(count)
        ]

    rows = generate_dated_rows(150)
    history = generate_dated_rows(40)
    joined_df = as_of_join(
        create_literal_table(spark, rows, "g int, day date, id int"),
        create_literal_table(spark, history, "g int, since date, entry int"),
        ["g"],
        "day",
        "since",
        "entry",
    )

    def get_latest_entry(group, day):
        candidates = (
            h[1:]
            for h in history
            if group and day and h[0] == group and h[1] and h[1] <= day
        )
        return max(candidates, default=(None, None))

    assert_same_rows(
        joined_df.collect(), [(*row, *get_latest_entry(*row[:2])) for row in rows]
    )


def test_merge_intervals_combines_overlapping_and_adjacent_ranges(spark, rng):
    ranges = list(generate_date_ranges(rng, 90))
    df = create_literal_table(spark, ranges, "g int, first date, last date").withColumn(
        "n", F.lit(1)
    )
    merged_rows = merge_intervals(
        df, ["g"], "first", "last", "run", {"n": F.sum}
    ).collect()

    covered_days = {
        (g, day) for g, start, end in ranges for day in inclusive_date_range(start, end)
    }
    merged_days = [
        (row.g, day)
        for row in merged_rows
        for day in inclusive_date_range(row.first, row.last)
    ]
    assert sorted(merged_days) == sorted(covered_days)
    for row in merged_rows:
        assert (row.g, row.first - timedelta(1)) not in covered_days
        assert row.run == sum(
            other.g == row.g and other.first <= row.first for other in merged_rows
        )
        assert row.n == sum(
            g == row.g and row.first <= start <= row.last for g, start, _ in ranges
        )


def test_interval_coverage_matches_brute_force(spark, rng):
    ranges = [
        (*interval, rng.choice([0.0, 2.5, 40.0]))
        for interval in generate_date_ranges(rng, 90)
    ]
    levels_by_group = defaultdict(dict)
    for group, start, end, level in ranges:
        for day in inclusive_date_range(start, end):
            levels_by_group[group][day] = max(
                level, levels_by_group[group].get(day, 0.0)
            )
    expected = [
        (
            group,
            min(level_by_day),
            max(level_by_day),
            len(level_by_day),
            sum(day - timedelta(1) not in level_by_day for day in level_by_day),
            sum(level_by_day.values()),
        )
        for group, level_by_day in levels_by_group.items()
    ]
    df = create_literal_table(
        spark, ranges, "g int, first date, last date, level double"
    )
    assert_same_rows(
        summarise_interval_coverage(df, ["g"], "first", "last", "level").collect(),
        expected,
    )


def test_interval_coverage_cost_is_independent_of_interval_length(spark):
    ranges = [(1, date.min, date.max, 1.0), (1, date(2023, 1, 1), date.max, 3.0)]
    df = create_literal_table(
        spark, ranges, "g int, first date, last date, level double"
    )
    coverage_df = summarise_interval_coverage(df, ["g"], "first", "last", "level")
    n_days, n_high_level_days = (
        (date.max - start).days + 1 for _, start, _, _ in ranges
    )
    assert coverage_df.collect() == [
        (1, date.min, date.max, n_days, 1, n_days + 2.0 * n_high_level_days)
    ]
    assert sum_operator_metric(coverage_df, "Generate", "numOutputRows") == 3 * len(
        ranges
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark, rng):
    chain_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
    ]
    df = create_literal_table(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    star_nodes = [*range(1_001, 1_500), 2_000]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1_000) for node in star_nodes
    ]
    assert collect_sorted_rows(connected_components(df)) == expected


def test_arm_column_names_are_unique():
    arm_by_column = counting.build_arm_column_names(
        ["", "NA", "PLACEBO", "Placebo", "total", None], taken=["Total"]
    )
    assert arm_by_column == {
        "(blank)": "",
        "NA": "NA",
        "PLACEBO": "PLACEBO",
        "Placebo (2)": "Placebo",
        "total (2)": "total",
        "NA (2)": None,
    }


@pytest.mark.parametrize("within", [[], ["g"]])
def test_expand_grid_pairs_each_row_with_every_level_in_its_group(spark, within):
    df = spark.range(7).selectExpr("id AS row", "nullif(id % 3, 0) AS g")
    levels_df = spark.range(900).selectExpr("id AS level", "nullif(id % 2, 0) AS g")
    grid_df = expand_grid(df, levels_df.select("level", *within), within)
    pairs = product(range(7), range(900))
    expected = [
        (row, level) for row, level in pairs if not within or row % 3 == level % 2
    ]
    assert collect_sorted_rows(grid_df, "row", "level") == expected


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    matched_df, unmatched_df = (
        bloom_prefilter(df, keys_df, ["key"], how) for how in ("semi", "anti")
    )
    assert keys_df.exceptAll(matched_df).isEmpty() and matched_df.count() < 10_010
    assert matched_df.count() + unmatched_df.count() == 100_000
