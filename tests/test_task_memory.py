"""Test that per-task memory stays bounded as the input tables grow. All data is synthetic."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from studyloom.jobs import intake
from studyloom.operators.skew import GROUP_ROWS_SETTING, TASK_ROWS_SETTING, SkewedKeys
from studyloom.plans import vitals
from studyloom.queries.statements import build_sql_statement
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    sum_operator_metric,
    write_tables,
)

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(GROUP_ROWS_SETTING, "100")
    configure(TASK_ROWS_SETTING, str(TASK_ROWS))


def make_pulse_reading(subject, day, value):
    return {
        "usubjid": f"S{subject}",
        "vstestcd": "PULSE",
        "visit": f"Day {day}",
        "vsdtc": f"2022-01-{day:02d}",
        "vsstresn": float(value),
    }


def study(n_subjects, extra_readings=()):
    """Build DM and VS records with four readings per subject, one before treatment starts."""
    subjects = range(n_subjects)
    dm = [
        {"usubjid": f"S{n}", "actarm": "Placebo", "rfxstdtc": "2022-01-02"}
        for n in subjects
    ]
    vs = [
        make_pulse_reading(n, day, 60 + n * day % 17)
        for n in subjects
        for day in (1, 8, 15, 22)
    ]
    return {"dm": dm, "vs": [*vs, *extra_readings]}


@pytest.mark.parametrize(
    ("n_subjects", "n_monitored"), [(500, 0), (1000, 0), (1000, 2000)]
)
def test_change_from_baseline_partition_count_scales_with_input(
    spark, tmp_path, n_subjects, n_monitored
):
    tables = study(
        n_subjects,
        [make_pulse_reading(0, 1 + n % 28, n % 90) for n in range(n_monitored)],
    )
    data_dir = write_tables(tmp_path, **tables)
    result = vitals.vitals_change_from_baseline(
        *Domains(spark, data_dir).load("vs", "dm")
    )
    _, expected = run_sql(data_dir, build_sql_statement("vitals_change_from_baseline"))
    assert_same_rows(result.collect(), expected)
    partition_counts = set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(result))
    )
    assert partition_counts == {str(len(tables["vs"]) // TASK_ROWS)}
    assert "Broadcast" not in get_physical_plan(result)


def test_skewed_key_is_salted_across_more_partitions_than_session_default(spark):
    df = spark.range(40 * TASK_ROWS, numPartitions=4).withColumn("key", F.lit(0))
    skewed_keys = SkewedKeys(df, ["key"])
    repartitioned = skewed_keys.in_bounded_tasks(
        skewed_keys.salted(df), ["key", "_salt"]
    )
    assert len(set(repartitioned.select(F.spark_partition_id()).collect())) > 16


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_validation_avoids_sorting_in_new_session(
    spark, tmp_path, awkward_dir, monkeypatch, broadcast_threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    session.conf.set(GROUP_ROWS_SETTING, "4")
    original_write = DataFrameWriter.parquet
    writes = []

    def write_spy(writer, *args, **kwargs):
        max_writers = int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writes.append((get_physical_plan(writer._df), max_writers))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result = intake.validate_domains(
        Domains(session, awkward_dir), Folder(session, str(tmp_path))
    )
    _, expected = run_sql(awkward_dir, build_sql_statement("validate_domains"))
    assert_same_rows(result.collect(), expected)
    assert len(writes) == 3
    for plan, max_writers in writes:
        assert "Sort" not in plan
        # Spark sorts a task's rows by outcome unless the writer limit exceeds the two output files.
        assert max_writers > 2


@pytest.mark.parametrize("n_subjects", [500, 2000])
def test_deduplication_bounds_task_size_without_map_side_aggregation(
    spark, tmp_path, n_subjects
):
    vs = Domains(spark, write_tables(tmp_path, **study(n_subjects)))["vs"]
    result = vitals.deduplicate_vitals(vs).withColumn("task", F.spark_partition_id())
    rows_by_task = Counter(row.task for row in result.collect())
    assert rows_by_task.total() == 4 * n_subjects
    assert max(rows_by_task.values()) < 1.5 * TASK_ROWS
    _, pre_shuffle_plan = get_physical_plan(result).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 1_000_000])
def test_skewed_duplicates_are_fully_counted_without_shuffling_every_row(
    spark, tmp_path, configure, task_rows
):
    configure(TASK_ROWS_SETTING, str(task_rows))
    duplicates = [make_pulse_reading(0, 2, 0.0), {}] * 1500 + [
        make_pulse_reading(0, 2, -0.0),
        make_pulse_reading(1, 1, 61),
    ]
    data_dir = write_tables(tmp_path, **study(100, duplicates))
    result = vitals.deduplicate_vitals(Domains(spark, data_dir)["vs"])
    _, expected = run_sql(data_dir, build_sql_statement("deduplicate_vitals"))
    assert_same_rows(result.collect(), expected)
    assert sum_operator_metric(result, "Exchange", "shuffleRecordsWritten") < 500
