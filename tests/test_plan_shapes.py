"""Tests for physical plan properties that query results on small datasets would not reveal."""

import re

import pytest

from studyloom.conventions import STANDING_COHORTS
from studyloom.jobs import subject_level
from studyloom.operators.skew import GROUP_ROWS_SETTING
from studyloom.plans import cohorts, incidence, routing, safety_report, vitals
from studyloom.sources.domains import Domains
from tests.support import get_physical_plan, sum_operator_metric


@pytest.fixture
def domains(spark, programme_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Domains(spark, programme_dir)


def find_table_scans(df, table_name):
    """Return the physical plan lines that scan the given table."""
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table_name}.parquet" in line
    ]


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2]))


def test_teae_incidence_scans_events_once_with_column_pruning_and_filter_pushdown(
    domains,
):
    (scan,) = find_table_scans(
        safety_report.teae_incidence(*domains.load("adae", "dm")), "adae"
    )
    assert "EqualTo(trtemfl,Y)" in scan
    assert get_scanned_columns(scan) == {
        "usubjid",
        "actarm",
        "aesoc",
        "aeterm",
        "trtemfl",
    }


def test_adsl_scans_vitals_once_and_shuffles_each_side_once(domains, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    adsl = subject_level.derive(domains)
    (scan,) = find_table_scans(adsl, "vs")
    assert get_scanned_columns(scan) == {"usubjid", "vsdtc", "vsstresn", "vsstresc"}
    assert get_physical_plan(adsl).count("Exchange hashpartitioning(usubjid") == 3


def test_top_terms_avoids_global_sort(domains):
    plan = get_physical_plan(
        safety_report.top_terms_with_ci(*domains.load("adae", "dm"))
    )
    assert "TakeOrderedAndProject(limit=10" in plan and "rangepartitioning" not in plan


def test_questions_are_routed_without_a_shuffle(domains):
    assert "Exchange" not in get_physical_plan(
        routing.route_questions(domains["questions"])
    )


def test_all_cohorts_share_one_scan(domains):
    assert (
        len(
            find_table_scans(
                cohorts.get_cohort_members(domains["adae"], STANDING_COHORTS), "adae"
            )
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("derive", "records"),
    [(incidence.teae_hierarchy, "adae"), (vitals.vitals_change_from_baseline, "vs")],
)
def test_large_subject_table_is_salted_and_not_broadcast(domains, derive, records):
    result = derive(*domains.load(records, "dm"))
    assert "Broadcast" not in get_physical_plan(
        result
    ) and "_salt" in get_physical_plan(result)
    result.collect()
    (scan,) = find_table_scans(result, records)
    assert "received_at" not in get_scanned_columns(scan)


@pytest.mark.parametrize("max_group_rows", ["1000", "1000000"])
def test_change_from_baseline_scans_and_shuffles_vitals_once(
    domains, configure, max_group_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(GROUP_ROWS_SETTING, max_group_rows)
    vs, dm = domains.load("vs", "dm")
    result = vitals.vitals_change_from_baseline(vs, dm)
    result.collect()
    assert (
        sum_operator_metric(result, "Scan parquet", "numOutputRows")
        <= vs.count() + dm.count()
    )
    assert (
        sum_operator_metric(result, "Exchange", "shuffleRecordsWritten")
        < 1.1 * vs.count()
    )


def test_vitals_of_subjects_without_serious_events_are_not_shuffled(domains, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = vitals.vitals_before_serious_events(*domains.load("adae", "vs"))
    result.collect()
    assert len(find_table_scans(result, "vs")) == 1
    assert (
        sum_operator_metric(result, "Exchange", "shuffleRecordsWritten")
        < domains["vs"].count() / 2
    )
