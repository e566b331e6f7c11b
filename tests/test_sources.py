"""Tests for input loading and atomic table writes."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.sources.csv_files import read_csv
from studyloom.sources.domains import CsvOptions, Domains, load_domain
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.schemas import SCHEMAS, SchemaError, conform_columns
from studyloom.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_folder,
)
from studyloom.sources.stored import (
    CsvTable,
    CommitLog,
    KeyedTable,
    PartitionedTable,
    StoredTable,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    table,
    sum_operator_metric,
)


class TestLoading:
    def test_schema_error_lists_all_missing_and_mistyped_columns(self, spark):
        invalid_df = (
            table(spark, "ex").drop("extrt").withColumn("exstdtc", F.current_date())
        )
        with pytest.raises(
            SchemaError, match="extrt is missing; .*exstdtc is date, not string"
        ):
            conform_columns(invalid_df, SCHEMAS["ex"], "ex")

    def test_nan_is_read_as_null_and_numeric_types_are_widened(self, spark):
        source_df = table(
            spark, "ex", [{"exdose": float("nan")}, {"exdose": 2.5}]
        ).withColumns(
            {
                "row_id": F.col("row_id").cast("int"),
                "exdose": F.col("exdose").cast("float"),
            }
        )
        loaded_df = conform_columns(source_df, SCHEMAS["ex"], "ex")
        assert loaded_df.dtypes == table(spark, "ex").dtypes
        assert collect_sorted_rows(loaded_df, "row_id", "exdose") == [
            (1, None),
            (2, 2.5),
        ]

    def test_timestamps_are_read_as_utc_regardless_of_session_time_zone(self, spark):
        timestamp = F.timestamp_seconds(F.lit(2**31))
        source_df = table(spark, "vs", [{}]).withColumn("received_at", timestamp)
        loaded_df = conform_columns(source_df, SCHEMAS["vs"], "vs")
        assert collect_sorted_rows(loaded_df, "received_at") == [
            (datetime(2038, 1, 19, 3, 14, 8),)
        ]

    def test_csv_accepts_source_column_names_in_any_order(self, spark, tmp_path):
        (tmp_path / "manual_map.csv").write_bytes(
            b'TERM.VALUE,Remark.1,ENTRY_NO,COLLECTED_VALUE\r\n007,x,2,"a,\n""b"""\r\nNA,y,3,""\r\n'
        )
        loaded_df = load_domain(spark, tmp_path, "manual_map", keep_extra=True)
        assert loaded_df.columns == [
            "entry_no",
            "collected_value",
            "term_value",
            "Remark.1",
        ]
        assert collect_sorted_rows(loaded_df) == [
            (2, 'a,\n"b"', "007", "x"),
            (3, None, None, "y"),
        ]

    @pytest.mark.parametrize(
        ("n_files", "single_line"), [(1, False), (2, False), (2, True)]
    )
    def test_csv_adds_row_ids_and_load_timestamps_only_when_requested(
        self, spark, configure, tmp_path, n_files, single_line
    ):
        configure("spark.sql.files.maxPartitionBytes", "64")
        (tmp_path / "ex.csv").mkdir()
        for file_index in range(n_files):
            records = "".join(
                f"a,X,{20 * file_index + dose},2014-03,NA\n" for dose in range(1, 21)
            )
            header = "USUBJID,EXTRT,EXDOSE,EXSTDTC,EXENDTC\n"
            (tmp_path / "ex.csv" / f"{file_index}.csv").write_text(header + records)
        with pytest.raises(
            SchemaError, match="row_id is missing; column received_at is missing"
        ):
            load_domain(spark, tmp_path, "ex")

        received_at = datetime(2024, 5, 6)
        ex = load_domain(
            spark, tmp_path, "ex", csv=CsvOptions(True, received_at, single_line)
        )
        expected = [
            (row_id, row_id, received_at) for row_id in range(1, 20 * n_files + 1)
        ]
        assert collect_sorted_rows(ex, "row_id", "exdose", "received_at") == expected
        assert collect_sorted_rows(ex.filter("exdose = 2"), "row_id", "exstdtc") == [
            (2, "2014-03")
        ]

    def test_load_with_requires_only_requested_columns(self, spark):
        domains = Domains(
            spark, "", {"dm": table(spark, "dm").select("sex", "usubjid")}
        )
        assert domains.load_with(dm=["usubjid"])[0].columns == ["usubjid", "sex"]
        with pytest.raises(SchemaError, match="dm: column actarm is missing$"):
            domains.load_with(dm=["usubjid", "actarm"])

    def test_tables_load_from_a_catalog(self, spark):
        table(spark, "dm", [{"usubjid": "1"}]).createOrReplaceGlobalTempView("dm")
        assert collect_sorted_rows(
            Domains(spark, "catalog:global_temp")["dm"], "usubjid"
        ) == [("1",)]

    def test_missing_table_error_includes_path(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="dm.parquet"):
            load_domain(spark, tmp_path, "dm")


class TestCsv:
    def test_strings_round_trip_except_null_markers(self, spark, output):
        special_tokens = ["", "NA", *'#",\\ \t\r\n\0\ufeff\U0001f912']
        texts = [None, *map("".join, product(special_tokens, repeat=4))]
        df = create_literal_table(spark, zip(texts, texts), "a string, `b.c` string")
        expected = [None if text in ("", "NA") else text for text in texts]
        assert_same_rows(
            CsvTable(output).replace(df).collect(), zip(expected, expected)
        )

    def test_timestamps_preserve_microsecond_precision(self, spark, output):
        rows = [(datetime(2023, 4, 7, 8, 42, 10, 123456),)]
        loaded_df = CsvTable(output).replace(
            create_literal_table(spark, rows, "t timestamp_ntz")
        )
        assert collect_sorted_rows(loaded_df) == rows

    def test_writes_header_and_na_for_null(self, spark, output):
        csv_table = CsvTable(output)
        csv_table.replace(
            create_literal_table(spark, [(None, 'a"b')], "n int, text string").coalesce(
                1
            )
        )
        (file,) = Path(*csv_table.locations()).glob("*.csv")
        assert file.read_text() == 'n,text\nNA,"a""b"\n'

    def test_types_can_be_inferred(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("n,text\n1,NA\nNA,x\n")
        assert collect_sorted_rows(read_csv(spark, str(tmp_path))) == [
            (None, "x"),
            (1, None),
        ]

    def test_header_schema_mismatch_raises(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text("b,a\n1,2\n")
        with pytest.raises(Exception, match="does not conform to the schema"):
            read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


class TestStoredTables:
    def test_replace_retains_and_lists_superseded_files(self, spark, output):
        stored_table = StoredTable(output)
        stored_table.replace(spark.range(2), author="first", kept=True)
        original_locations = stored_table.locations()
        assert collect_sorted_rows(
            stored_table.replace(spark.range(5, 6), author="second")
        ) == [(5,)]
        assert stored_table.notes() == {"author": "second", "kept": True}
        assert stored_table.superseded() == original_locations
        assert spark.read.parquet(*original_locations).count() == 2

    def test_failed_write_leaves_table_unchanged(self, spark, output):
        stored_table = StoredTable(output)
        failing_df = spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull())
        with pytest.raises(PySparkException):
            stored_table.replace(failing_df)
        assert not stored_table.exists()
        with pytest.raises(FileNotFoundError):
            stored_table.read()

        stored_table.replace(spark.range(1))
        with pytest.raises(PySparkException):
            stored_table.append(failing_df, applied=True)
        assert (
            collect_sorted_rows(stored_table.read()) == [(0,)]
            and stored_table.notes() == {}
        )

    def test_commit_log_returns_latest_entry(self, output):
        commit_log = CommitLog(output)
        assert commit_log.latest() == {}
        for number in range(1, 11):
            commit_log.record({"number": number, "text": "é"})
            assert commit_log.latest() == {"number": number, "text": "é"}

    def test_existing_file_is_not_overwritten(self, output):
        output.write_text("note", "first")
        with pytest.raises(FileExistsError):
            output.write_text("note", "second")
        assert output.read_text("note") == "first"

    def test_merge_keeps_latest_row_per_key_before_and_after_compaction(
        self, spark, output
    ):
        keyed_table = KeyedTable(output, ["k"], fold_size=2)
        expected = {"a": 0, "z": 0}
        keyed_table.replace(
            create_literal_table(spark, expected.items(), "k string, v int")
        )
        (base_location,) = keyed_table.locations()
        part_counts = []
        for upserts in [
            {"a": 1, None: 2},
            {"b": 3},
            {"a": None, None: 5},
            {"c": 6},
            {"b": 7},
        ]:
            keyed_table.merge(
                create_literal_table(spark, upserts.items(), "k string, v int")
            )
            expected |= upserts
            assert_same_rows(keyed_table.read().collect(), expected.items())
            part_counts.append(len(keyed_table.parts()))
        assert (
            part_counts == [2, 2, 3, 2, 3] and keyed_table.parts()[0] == base_location
        )
        with pytest.raises(TypeError, match="must be read as a KeyedTable"):
            StoredTable(output).read()

    def test_merged_table_requires_compaction_for_external_readers(self, spark, output):
        keyed_table = KeyedTable(output, ["id"])
        keyed_table.replace(spark.range(3).withColumn("v", F.lit("old")))
        keyed_table.merge(spark.range(1).withColumn("v", F.lit("new")))
        with pytest.raises(RuntimeError, match="compact it first"):
            keyed_table.locations()
        keyed_table.compact()
        parquet_df = spark.read.parquet(*keyed_table.locations())
        assert collect_sorted_rows(parquet_df) == [(0, "new"), (1, "old"), (2, "old")]

    @pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
    def test_small_merge_avoids_full_shuffle_on_read_and_full_scan_on_lookup(
        self, spark, configure, output, broadcast_threshold
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        keyed_table = KeyedTable(output, ["id"], lookup_key="id")
        keyed_table.replace(
            spark.range(200_000).repartition(8).withColumn("v", F.lit(0))
        )
        keyed_table.merge(spark.range(5).withColumn("v", F.lit(1)))
        totals_df = keyed_table.read().agg(F.count("*"), F.sum("v"))
        assert totals_df.collect() == [(200_000, 5)]
        assert sum_operator_metric(totals_df, "Exchange", "shuffleRecordsWritten") < 100

        matched_df = keyed_table.look_up(
            create_literal_table(spark, [(3,), (77_777,)], "id long")
        )
        assert sorted(matched_df.collect()) == [(3, 1), (77_777, 0)]
        assert (
            0
            < sum_operator_metric(matched_df, "Scan parquet", "numOutputRows")
            < 25_000
        )

    def test_aggregates_accumulate_across_merges(self, spark, output):
        keyed_table = KeyedTable(
            output, ["k"], totals={"n": F.sum, "low": F.min}, fold_size=3
        )
        for row in [("a", 1, 5), ("a", 2, 3), ("b", 1, 9), ("a", -1, 4)]:
            keyed_table.merge(
                create_literal_table(spark, [row], "k string, n bigint, low int")
            )
        assert collect_sorted_rows(keyed_table.read()) == [("a", 2, 3), ("b", 1, 9)]

    def test_replace_partition_leaves_existing_files_unchanged(self, spark, output):
        schema = "study string, year int, v int"
        partitioned_table = PartitionedTable(output, ["study", "year"])
        rows = [(None, 2020, 0), ("007", 2020, 1), ("007", 2021, 2), ("7", 2020, 3)]
        partitioned_table.replace(create_literal_table(spark, rows, schema))
        mtimes_before = get_file_mtimes(output.path)

        replacement_df = create_literal_table(
            spark, [("007", 2021, 9), ("7", 2020, 8)], schema
        )
        partitioned_table.replace_partition("007", replacement_df)
        assert collect_sorted_rows(partitioned_table.read()) == [
            (None, 2020, 0),
            ("007", 2021, 9),
            ("7", 2020, 3),
        ]
        assert mtimes_before.items() <= get_file_mtimes(output.path).items()
        assert collect_sorted_rows(
            spark.read.parquet(*partitioned_table.locations())
        ) == collect_sorted_rows(partitioned_table.read())
        assert collect_sorted_rows(
            spark.read.parquet(*partitioned_table.superseded()), "v"
        ) == [(1,), (2,)]

        partitioned_table.replace_partition("007", replacement_df.limit(0))
        assert collect_sorted_rows(partitioned_table.read()) == [
            (None, 2020, 0),
            ("7", 2020, 3),
        ]

    @pytest.mark.parametrize("study", [None, "a/b=c%20 [é]*{1,2}?\\"])
    def test_replace_partition_handles_null_and_special_characters(
        self, spark, output, study
    ):
        partitioned_table = PartitionedTable(output, ["study"])
        schema = "study string, v int"
        partitioned_table.replace(
            create_literal_table(spark, [(study, 1), ("z", 1)], schema)
        )
        partitioned_table.replace_partition(
            study, create_literal_table(spark, [(study, 2)], schema)
        )
        assert collect_sorted_rows(partitioned_table.read()) == [(study, 2), ("z", 1)]


class TestScratch:
    def test_scratch_folder_is_created_under_configured_folder(self, spark):
        shared_folder = get_shared_folder(spark)
        assert shared_folder.path == spark.conf.get(
            CHECKPOINT_SETTING, shared_folder.path
        )
        folder = create_scratch_folder(spark, "test")
        assert (
            folder.path.startswith(shared_folder.path)
            and folder.exists()
            and folder.names() == []
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_does_not_fall_back_to_local_folder(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    def test_folder_slash_operator_joins_paths(self, spark):
        assert (Folder(spark, "hdfs:///data/") / "ds").path == "hdfs:///data/ds"
