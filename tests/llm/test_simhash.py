"""Test SimHash fingerprints, vantage-point search and grouping against brute-force results."""

import random
import re

import numpy as np
import pytest

from studyloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from studyloom.llm.union_find import UnionFind
from studyloom.llm.vantage_trees import VantageTree, build_forest_views
from studyloom.sources.lookups import create_literal_table
from tests.llm.brute_force import (
    are_close,
    find_component_min_ids,
    simhash,
    compute_simhash_groups,
)
from tests.llm.corpus import (
    apply_random_edits,
    create_documents_from_texts,
    generate_prose,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def generate_synthetic_fingerprints():
    """Generate chains with 1- to 5-bit steps, a dense cluster, and values sharing 22 low bits."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [flip_random_bits(0, rng.randint(0, 6)) for _ in range(300)]
    values += [rng.getrandbits(42) << 22 for _ in range(300)]
    for _ in range(150):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(flip_random_bits(values[-1], rng.choice([1, 3, 4, 4, 4, 5])))
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("n_trees", [1, 2, 3, 5])
def test_every_pair_within_hamming_radius_shares_a_leaf(n_trees):
    points = generate_synthetic_fingerprints()
    is_candidate = np.zeros((len(points), len(points)), bool)
    for view in build_forest_views(n_trees, 4):
        for _, member_indices, probe_indices in VantageTree(points, view, 4, 8).search(
            points, True
        ):
            assert len(member_indices) <= 8
            is_candidate[
                np.ix_(member_indices, np.concatenate([member_indices, probe_indices]))
            ] = True
    assert np.all(
        (is_candidate | is_candidate.T)[np.bitwise_count(points[:, None] ^ points) <= 4]
    )


def test_forest_prunes_more_pairs_than_single_tree():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)

    def compute_comparison_ratio(n_trees):
        n_comparisons = sum(
            len(member_indices) * (len(member_indices) + len(probe_indices))
            for view in build_forest_views(n_trees, 4)
            for _, member_indices, probe_indices in VantageTree(
                points, view, 4, 32
            ).search(points, True)
        )
        return n_comparisons / (len(points) ** 2 / 2)

    assert compute_comparison_ratio(3) < min(0.05, compute_comparison_ratio(1) / 3)


def test_union_find_roots_long_chain_at_min_node():
    union_find = UnionFind(50_001)
    nodes = np.arange(1, 50_000)
    union_find.unite(nodes, nodes + 1)
    members, roots = union_find.links()
    assert np.array_equal(members, nodes + 1) and set(roots) == {1}


@pytest.mark.parametrize(("n_trees", "rows_per_task"), [(3, 20), (1, 100), (3, 10_000)])
def test_components_are_exact_regardless_of_partitioning(
    spark, configure, n_trees, rows_per_task
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    values = generate_synthetic_fingerprints().view(np.int64).tolist()
    fingerprints = create_literal_table(
        spark, zip(values), "fingerprint long"
    ).repartition(3)
    components = find_fingerprint_components(fingerprints, 4, n_trees, rows_per_task)
    expected_roots = find_component_min_ids(values, values, are_close)
    assert dict(components.collect()) == {
        value: root for value, root in zip(values, expected_roots) if value != root
    }


def test_assigns_fingerprints_and_groups_to_edge_case_rows(
    awkward_docs, awkward_rows, no_docs
):
    assert_same_rows(
        find_near_duplicate_groups(awkward_docs).collect(),
        compute_simhash_groups(awkward_rows),
    )
    assert find_near_duplicate_groups(no_docs).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_groups_of_exact_and_near_duplicates(spark):
    rng = random.Random(1)
    base_text = generate_prose(rng, 300)
    texts = [generate_prose(rng, 40) for _ in range(50)] + ["the same"] * 50
    texts += [apply_random_edits(rng, base_text, 1) for _ in range(50)]
    rng.shuffle(texts)
    expected = compute_simhash_groups(list(enumerate(texts)))
    assert len({group for _, _, group in expected}) < 70
    assert_same_rows(
        find_near_duplicate_groups(create_documents_from_texts(spark, texts)).collect(),
        expected,
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(
    awkward_docs, awkward_rows
):
    deduplicated = drop_near_duplicates(awkward_docs)
    assert deduplicated.columns == awkward_docs.columns
    first_row_by_fingerprint = {}
    for row in sorted(awkward_rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_row_by_fingerprint.setdefault(simhash(row[1]), row)
    assert_same_rows(
        collect_sorted_rows(deduplicated, "doc_id", "text", "lang"),
        first_row_by_fingerprint.values(),
    )


def test_deduplication_shuffles_each_join_side_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduplicated = drop_near_duplicates(
        create_documents_from_texts(spark, ["a b", "a b", "c"]).repartition(2)
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((?:cast\()?identity",
                get_physical_plan(deduplicated),
            )
        )
        == 2
    )
    assert collect_sorted_rows(deduplicated, "text") == [("a b",), ("c",)]
