"""Test live table contents after each micro-batch and after recovery from a mid-batch failure."""

import math
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studyloom.queries.statements import build_sql_statement
from studyloom.session import overridden, shuffle_partitions
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import source_name
from studyloom.sources.stored import KeyedTable
from studyloom.streaming.catalog import open_live_table
from studyloom.streaming.live_join import (
    CHANGE_LOG_SETTING,
    STATE_FORMAT_SETTING,
    STATE_STORE_SETTING,
)
from studyloom.streaming.sizing import (
    TASK_BYTES_SETTING,
    WRITE_BUFFER_SETTING,
    TaskSizing,
)
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


class LiveTableFeeder:
    """Feeds records to a live table, reopening the table for every batch."""

    def __init__(self, spark, folder: Path, name: str, **static_tables):
        self._domains = Domains(
            spark, write_tables(folder / "standing", **static_tables)
        )
        self._folder = Folder(spark, str(folder))
        self._name = name
        self._file_numbers = count()

    def open(self):
        return open_live_table(
            self._name, self._domains, self._folder / "landing", self._folder
        )

    def send(self, **feeds):
        for feed, records in feeds.items():
            landing_dir = (self._folder / "landing" / feed).create()
            staging_file = self._folder / "upload"
            arrow_table = (
                records
                if isinstance(records, pa.Table)
                else build_arrow_table(feed, records)
            )
            pq.write_table(arrow_table, staging_file.path)
            staging_file.move_to(landing_dir / f"{next(self._file_numbers)}.parquet")

    def deliver(self, **feeds):
        self.send(**feeds)
        live_table = self.open()
        live_table.catch_up()
        return live_table.read()

    def deliver_and_crash(self, fail_after_merges: int, **feeds):
        """Inject a failure after the given number of merges, before Spark commits the batch."""
        original_merge = KeyedTable.merge
        merge_counter = count(1)

        def merge_then_fail(*args, **kwargs):
            original_merge(*args, **kwargs)
            if next(merge_counter) == fail_after_merges:
                raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.deliver(**feeds)


def test_late_form_resequences_only_affected_subject(spark, tmp_path):
    def make_form(row_id, patnum):
        return {"row_id": row_id, "study": "S1", "patnum": patnum, "it_dsterm": "left"}

    feeder = LiveTableFeeder(spark, tmp_path, "disposition")
    assert feeder.deliver().isEmpty()
    feeder.deliver(
        ds_raw=[
            make_form(1, "a"),
            make_form(5, "a"),
            make_form(6, None),
            make_form(7, "b"),
        ]
    )
    feeder.deliver_and_crash(1, ds_raw=[make_form(2, "a"), make_form(3, None)])
    dsseq_by_row_id = dict(collect_sorted_rows(feeder.deliver(), "row_id", "dsseq"))
    assert dsseq_by_row_id == {1: 1, 2: 2, 5: 3, 3: 1, 6: 2, 7: 1}
    latest_part = KeyedTable(Folder(spark, f"{tmp_path}/disposition"), []).parts()[-1]
    assert collect_sorted_rows(spark.read.parquet(latest_part), "row_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]


def test_feed_accepts_both_source_and_normalised_column_names(spark, tmp_path):
    def make_form_table(row_id):
        form = {"row_id": row_id, "it_dsterm": "left", "it_dsstdat": "1-2-2023"}
        return build_arrow_table("ds_raw", [form])

    feeder = LiveTableFeeder(spark, tmp_path, "disposition")
    feeder.send(ds_raw=make_form_table(1))
    ds = feeder.deliver(
        ds_raw=make_form_table(2).rename_columns(
            [*map(source_name, make_form_table(2).column_names)]
        )
    )
    assert collect_sorted_rows(ds, "row_id", "dsterm", "dsstdtc") == [
        (n, "left", "2023-01-02") for n in (1, 2)
    ]


@pytest.mark.parametrize(
    ("name", "feed", "column"),
    [
        ("disposition", "ds_raw", "it_dsterm"),
        ("first_dose", "ex", "exdose"),
        ("first_dose", "ex", "received_at"),
        ("answers", "questions", "question_id"),
        ("amended_severity", "ae_amendments", "is_deleted"),
    ],
)
def test_missing_input_column_fails_stream(spark, tmp_path, name, feed, column):
    feeder = LiveTableFeeder(spark, tmp_path, name)
    with pytest.raises(
        StreamingQueryException, match=f"0.parquet: column {column} is missing"
    ):
        feeder.deliver(**{feed: build_arrow_table(feed, [{}]).drop_columns(column)})
    assert feeder.open().read().isEmpty()


def test_earlier_dose_replaces_stored_first_dose(spark, tmp_path):
    def make_dose(row_id, start):
        return {"row_id": row_id, "usubjid": "a", "exdose": 5.0, "exstdtc": start}

    feeder = LiveTableFeeder(spark, tmp_path, "first_dose")
    assert collect_sorted_rows(feeder.deliver(ex=[make_dose(1, "2023-01-01T08")])) == [
        ("a", 1, None, None)
    ]
    assert collect_sorted_rows(
        feeder.deliver(ex=[make_dose(4, "2023-03-01")]), "row_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        feeder.deliver(ex=[make_dose(2, "2023-04-01")]), "row_id"
    ) == [(4,)]


def test_state_defaults_to_rocksdb_with_one_partition_per_core(spark, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    conf_before = spark.conf.getAll
    try:
        LiveTableFeeder(spark, tmp_path, "first_dose").deliver(ex=[{}])
        assert spark.conf.getAll == conf_before
    finally:
        spark.conf.set(conf_key, original_value)
    rocksdb_logs = list(tmp_path.glob("first_dose/_checkpoint/state/0/*/1.changelog"))
    assert len(rocksdb_logs) == spark.sparkContext.defaultParallelism


def test_last_known_alive_date_never_decreases(spark, tmp_path):
    feeder = LiveTableFeeder(spark, tmp_path, "last_known_alive", dm=[{"usubjid": "a"}])
    events = [
        {"usubjid": usubjid, "aestdtc": "2023-05-01"} for usubjid in ("a", "stranger")
    ]
    assert collect_sorted_rows(feeder.deliver(adae=events)) == [
        ("a", date(2023, 5, 1), "AE")
    ]
    earlier_reading = {"usubjid": "a", "vsdtc": "2023-04-01", "vsstresn": 1.0}
    assert collect_sorted_rows(feeder.deliver(vs=[earlier_reading])) == [
        ("a", date(2023, 5, 1), "AE")
    ]


def test_readings_are_deduplicated_across_batches_and_crashes(spark, tmp_path):
    def make_reading(time, value):
        return {
            "usubjid": "a",
            "vstestcd": "T",
            "vsdtc": f"2023-05-01T{time}",
            "vsstresn": value,
        }

    feeder = LiveTableFeeder(spark, tmp_path, "daily_vitals")
    feeder.deliver(vs=[make_reading("08", 60.0), make_reading("08", 60.0)])
    feeder.deliver_and_crash(1, vs=[make_reading("08", 60.0), make_reading("09", 60.0)])
    daily_vitals = feeder.deliver(
        vs=[make_reading("09", 60.0), make_reading("09", 90.0)]
    )
    assert collect_sorted_rows(daily_vitals) == [
        ("a", "T", date(2023, 5, 1), 3, 60.0, 70.0, 90.0)
    ]


def count_tasks_by_stage(spark, query) -> list[int]:
    """Return the number of tasks in each stage of a streaming query's last job."""
    tracker = spark.sparkContext.statusTracker()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(query.runId)))
    return [
        tracker.getStageInfo(stage_id).numTasks
        for stage_id in sorted(last_job.stageIds)
    ]


def test_task_count_scales_with_input_and_persists_across_restarts(
    spark, tmp_path, configure, monkeypatch
):
    def make_reading(n, **overrides):
        measured_at = f"2023-05-{1 + n % 28:02d}T{n % 24:02d}"
        return {
            "usubjid": f"S{n % 50}",
            "vstestcd": "T",
            "vsdtc": measured_at,
            "vsstresn": n / 8,
            **overrides,
        }

    # Synthetic readings with null and invalid fields, a heavily duplicated row and redelivered rows.
    edge_cases = [
        make_reading(1, **{column: None})
        for column in ("usubjid", "vstestcd", "vsdtc", "vsstresn")
    ]
    edge_cases += [
        make_reading(2, usubjid=""),
        make_reading(3, vsdtc="2023-02-30"),
        make_reading(4, vsstresn=math.nan),
    ]
    first_batch = [
        *map(make_reading, range(2000)),
        *edge_cases,
        *[make_reading(5)] * 500,
    ]
    second_batch = [*map(make_reading, range(1500, 3500)), *edge_cases]

    original_merge, queries = KeyedTable.merge, []

    def merge_spy(*args, **kwargs):
        queries.extend(spark.streams.active)
        original_merge(*args, **kwargs)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    feeder = LiveTableFeeder(spark, tmp_path, "daily_vitals")
    assert feeder.deliver().isEmpty()
    feeder.send(vs=first_batch)
    n_tasks = shuffle_partitions(spark) + 4
    files = [tmp_path / f"landing/vs/{number}.parquet" for number in range(2)]
    task_bytes = math.ceil(files[0].stat().st_size / n_tasks)
    configure(TASK_BYTES_SETTING, str(task_bytes))
    conf_before = spark.conf.getAll
    feeder.deliver_and_crash(1)
    daily_vitals = feeder.deliver(vs=second_batch)

    full_data_dir = write_tables(tmp_path / "all", vs=first_batch + second_batch)
    _, expected = run_sql(full_data_dir, build_sql_statement("stream_daily_vitals"))
    assert_same_rows(daily_vitals.collect(), expected)
    for query, file in zip(queries, files, strict=True):
        n_splits = math.ceil(file.stat().st_size / task_bytes)
        assert count_tasks_by_stage(spark, query) == [n_splits, n_tasks, n_tasks]
    assert spark.conf.getAll == conf_before


def test_added_partitions_share_write_buffer_budget_unless_configured(
    spark, output, configure
):
    feed = (output / "feed").create()
    base_partitions = shuffle_partitions(spark)
    sizing = TaskSizing(feed, output / "table")
    configure(TASK_BYTES_SETTING, "100")
    feed.write_bytes("few", bytes(100))
    assert sizing.state_settings() == {}
    feed.write_bytes("many", bytes(300 * base_partitions))
    settings = sizing.state_settings()
    assert settings["spark.sql.shuffle.partitions"] > 3 * base_partitions
    assert (
        settings["spark.sql.shuffle.partitions"] * settings[WRITE_BUFFER_SETTING]
        <= 64 * base_partitions
    )
    configure(WRITE_BUFFER_SETTING, "32")
    assert WRITE_BUFFER_SETTING not in sizing.state_settings()


def test_earliest_received_at_updates_for_already_counted_subject(spark, tmp_path):
    def make_event(received_at):
        return {
            "usubjid": "a",
            "actarm": "X",
            "trtemfl": "Y",
            "received_at": received_at,
        }

    dm = [{"usubjid": usubjid, "actarm": "X"} for usubjid in "ab"]
    feeder = LiveTableFeeder(spark, tmp_path, "teae_incidence", dm=dm)
    feeder.deliver(adae=[make_event(datetime(2023, 2, 1))])
    incidence = feeder.deliver(adae=[make_event(datetime(2023, 1, 1))])
    assert collect_sorted_rows(incidence) == [
        ("X", None, None, 1, 2, 0.5, datetime(2023, 1, 1))
    ]


@pytest.mark.parametrize("merges_before_crash", [1, 2])
def test_amendments_retract_superseded_events(spark, tmp_path, merges_before_crash):
    def make_event(row_id, severity, **overrides):
        return {
            "row_id": row_id,
            "actarm": "X",
            "trtemfl": "Y",
            "aesev": severity,
            **overrides,
        }

    feeder = LiveTableFeeder(
        spark,
        tmp_path,
        "amended_severity",
        adae=[make_event(1, "MILD"), make_event(2, "MILD")],
    )
    assert collect_sorted_rows(feeder.deliver()) == [("X", "MILD", 2, 0)]
    deletion = {"amendment_id": 9, "row_id": 2, "is_deleted": True}
    feeder.deliver_and_crash(
        merges_before_crash, ae_amendments=[make_event(1, "SEVERE"), deletion]
    )
    stale_amendment = make_event(2, "MODERATE", amendment_id=8)
    assert collect_sorted_rows(feeder.deliver(ae_amendments=[stale_amendment])) == [
        ("X", "SEVERE", 1, 1)
    ]

    more_events = [make_event(row_id, "MILD") for row_id in (1, 2, 3)]
    for _ in range(2):
        counts = LiveTableFeeder(
            spark, tmp_path, "amended_severity", adae=more_events
        ).deliver()
        assert collect_sorted_rows(counts) == [
            ("X", "MILD", 1, 0),
            ("X", "SEVERE", 1, 1),
        ]


def test_alert_is_emitted_once_regardless_of_arrival_order(spark, tmp_path):
    def make_event(row_id, onset):
        return {"row_id": row_id, "usubjid": "a", "aeser": "Y", "aestdtc": onset}

    def make_dose(row_id, end):
        period = {"exstdtc": "2023-01-01", "exendtc": end}
        return {"row_id": row_id, "usubjid": "a", "exdose": 1.0, **period}

    feeder = LiveTableFeeder(spark, tmp_path, "serious_event_alerts")
    assert feeder.deliver(adae=[make_event(1, "2023-06-30")]).isEmpty()
    feeder.deliver(ex=[make_dose(1, "2023-06-30"), make_dose(2, "9999-12-31")])
    alerts = feeder.deliver(adae=[make_event(2, "2023-07-01")])
    assert collect_sorted_rows(alerts, "event_row_id", "dose_row_id") == [
        (1, 1),
        (1, 2),
        (2, 2),
    ]


def make_serious_event(row_id, **overrides):
    return {
        "row_id": row_id,
        "usubjid": "a",
        "aeser": "Y",
        "aestdtc": "2023-01-15",
        **overrides,
    }


def make_january_dose(row_id, **overrides):
    period = {"exstdtc": "2023-01-01", "exendtc": "2023-01-31"}
    return {"row_id": row_id, "usubjid": "a", "exdose": 1.0, **period, **overrides}


def test_alert_join_uses_one_state_store_per_partition_and_handles_edge_cases(
    spark, tmp_path
):
    # Synthetic records with duplicate row IDs, null and empty subject IDs, and partial or null dates.
    subject_overrides = [{}, {}, {"usubjid": None}, {"usubjid": ""}]
    events = [
        make_serious_event(1, **overrides)
        for overrides in (*subject_overrides, {"aestdtc": "2023-01"})
    ]
    doses = [
        make_january_dose(2, **overrides)
        for overrides in (*subject_overrides, {"exendtc": None})
    ]
    feeder = LiveTableFeeder(spark, tmp_path, "serious_event_alerts")
    conf_before = spark.conf.getAll
    feeder.deliver(adae=[*events, {}], ex=[])
    assert collect_sorted_rows(feeder.deliver(ex=[*doses, {}]), "usubjid") == [
        ("",),
        *[("a",)] * 4,
    ]
    assert spark.conf.getAll == conf_before
    assert not list(tmp_path.glob("serious_event_alerts/_checkpoint/state/0/1/left-*"))


def test_alerts_resume_from_legacy_checkpoint_and_write_snapshot(spark, tmp_path):
    feeder = LiveTableFeeder(spark, tmp_path, "serious_event_alerts")
    with overridden(spark, {STATE_FORMAT_SETTING: "2", CHANGE_LOG_SETTING: "true"}):
        feeder.deliver(adae=[make_serious_event(1)], ex=[make_january_dose(1)])
    alerts = feeder.deliver(adae=[make_serious_event(2)], ex=[make_january_dose(2)])
    assert collect_sorted_rows(alerts, "event_row_id", "dose_row_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    state_dir = (
        tmp_path / "serious_event_alerts/_checkpoint/state/0/1/left-keyToNumValues"
    )
    assert (state_dir / "1.changelog").exists()
    assert (state_dir / "2.zip").exists() and not (state_dir / "2.changelog").exists()


def test_alerts_run_with_configured_state_store_provider(spark, tmp_path, configure):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure(STATE_STORE_SETTING, hdfs_provider)
    feeder = LiveTableFeeder(spark, tmp_path, "serious_event_alerts")
    assert (
        feeder.deliver(adae=[make_serious_event(1)], ex=[make_january_dose(1)]).count()
        == 1
    )


def test_follow_processes_new_questions_and_stays_active(spark, tmp_path):
    feeder = LiveTableFeeder(
        spark, tmp_path, "answers", adae=[{"usubjid": "a", "aeterm": "Rash"}]
    )
    feeder.deliver(questions=[{"question_id": 1, "question": "rash"}])
    feeder.send(questions=[{"question_id": 2, "question": "nausea"}])
    live_table = feeder.open()
    query = live_table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(live_table.read(), "question_id", "n_subjects") == [
        (1, 1),
        (2, 0),
    ]
