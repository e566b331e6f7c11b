"""Tests for batch job outputs, reruns and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studyloom.jobs import (
    cohorts,
    disposition,
    event_store,
    intake,
    reporting_run,
    safety_report,
    subject_level,
    subject_refresh,
)
from studyloom.queries.derivations import LOAD_CUT_OFFS
from studyloom.queries.statements import build_sql_statement
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.schemas import SchemaError
from studyloom.sources.stored import CsvTable, StoredTable
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    table,
    write_tables,
)


def run_reference_sql(data_dir, query):
    return run_sql(data_dir, build_sql_statement(query))[1]


@pytest.fixture(scope="module")
def resumed_run(spark, awkward_dir, tmp_path_factory):
    """Return the output folder of a reporting run resumed after failing in its second step."""
    output = Folder(spark, str(tmp_path_factory.mktemp("run")))

    def raise_storage_error(*_args, **_kwargs):
        raise OSError("storage went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="storage went away"
    ):
        patch.setattr(subject_level, "publish_log", raise_storage_error)
        reporting_run.run(Domains(spark, awkward_dir), output)
    reporting_run.run(Domains(spark, awkward_dir), output)
    return output


class TestReportingRun:
    def test_resume_skips_completed_steps_and_reruns_failed_step(self, resumed_run):
        manifest = StoredTable(resumed_run / reporting_run.MANIFEST).read()
        assert dict(collect_sorted_rows(manifest, "step_no", "attempt")) == {
            1: 1,
            2: 2,
            3: 2,
            4: 2,
            5: 2,
            6: 2,
        }
        assert StoredTable(resumed_run / disposition.TABLE).superseded() == []
        assert len(StoredTable(resumed_run / subject_level.TABLE).superseded()) == 1

    def test_rerunning_completed_run_is_noop(self, spark, awkward_dir, resumed_run):
        mtimes_before = get_file_mtimes(resumed_run.path)
        manifest = reporting_run.run(Domains(spark, awkward_dir), resumed_run)
        stored = StoredTable(resumed_run / reporting_run.MANIFEST).read()
        assert collect_sorted_rows(manifest) == collect_sorted_rows(stored)
        assert get_file_mtimes(resumed_run.path) == mtimes_before

    def test_run_id_cannot_be_reused_with_different_inputs(
        self, spark, empty_dir, resumed_run
    ):
        with pytest.raises(
            reporting_run.RunIdConflictError, match="choose another run id"
        ):
            reporting_run.run(Domains(spark, empty_dir), resumed_run)

    @pytest.mark.parametrize(
        ("name", "query"),
        [
            (disposition.TABLE, "build_disposition"),
            (disposition.UNMAPPED, "unmapped_terms"),
            (disposition.LOG, "disposition_run_log"),
            (subject_level.TABLE, "build_subject_level"),
            (subject_level.LOG, "subject_level_run_log"),
            (safety_report.SEVERITY, "severity_distribution"),
            (safety_report.TOP_TERMS, "top_terms_with_ci"),
            (safety_report.LOG, "safety_run_log"),
            (cohorts.FILTERS, "route_questions"),
            (cohorts.ANSWERS, "answer_questions"),
        ],
    )
    def test_resumed_outputs_match_reference_sql(
        self, awkward_dir, resumed_run, name, query
    ):
        published = StoredTable(resumed_run / name).read()
        assert_same_rows(published.collect(), run_reference_sql(awkward_dir, query))

    @pytest.mark.parametrize("job", [disposition, subject_level])
    def test_csv_exports_match_typed_tables(self, resumed_run, job):
        typed_rows = StoredTable(resumed_run / job.TABLE).read().collect()
        expected = [
            [None if value in ("", "NA") else value for value in row]
            for row in typed_rows
        ]
        assert_same_rows(CsvTable(resumed_run / job.CSV).read().collect(), expected)

    def test_report_is_stored_sorted_with_one_column_per_arm(self, resumed_run):
        (location,) = StoredTable(resumed_run / safety_report.REPORT).locations()
        report = pq.read_table(sorted(Path(location).glob("*.parquet")))
        assert report["row_no"].to_pylist() == list(range(1, len(report) + 1))
        assert report.column_names == [
            *[
                "aesoc",
                "aeterm",
                "(blank)",
                "2.5 mg `open`",
                "High Dose",
                "Low Dose",
                "PLACEBO",
            ],
            *["Placebo (2)", "Screen Failure", "Total (2)", "NA", "Total", "row_no"],
        ]

    def test_cohort_lists_include_all_subjects(self, resumed_run):
        cohort_rows = (
            StoredTable(resumed_run / cohorts.LISTS).read().orderBy("list_no").collect()
        )
        for answer in StoredTable(resumed_run / cohorts.ANSWERS).read().collect():
            members = [
                row for row in cohort_rows if row.filter_value == answer.filter_value
            ]
            assert [row.list_no for row in members] == list(
                range(1, answer.n_subjects + 1)
            )
            assert [row.usubjid for row in members[:5]] == answer.first_ids

    @pytest.mark.parametrize("job", [disposition, subject_level, safety_report])
    def test_logs_record_run_timestamp_and_lineage(self, resumed_run, job):
        metadata = StoredTable(resumed_run / job.LOG).notes()
        assert datetime.fromisoformat(metadata["run_at"]).tzinfo is not None
        assert metadata["inputs"] and metadata["columns"]
        assert all(
            StoredTable(resumed_run / name).exists() for name in metadata["outputs"]
        )

    def test_logs_record_input_tables(self, spark, empty_dir, resumed_run, output):
        def get_logged_inputs(folder, job):
            return StoredTable(folder / job.LOG).notes()["inputs"]

        domains = Domains(spark, empty_dir)
        subject_level.run(domains, output)
        safety_report.run(*safety_report.load_inputs(domains), output)
        assert get_logged_inputs(output, subject_level)[4:] == [
            "ds_raw",
            "study_ct",
            "manual_map",
        ]
        assert get_logged_inputs(resumed_run, subject_level)[4:] == ["ds"]
        assert get_logged_inputs(output, safety_report) == ["adae", "dm"]
        assert get_logged_inputs(resumed_run, safety_report) == ["adae", "adsl"]

    def test_logs_preview_first_records_and_top_terms(self, awkward_dir, resumed_run):
        def get_preview(job):
            rows = StoredTable(resumed_run / job.LOG).notes()["preview"]
            return [tuple(row.values()) for row in rows]

        rows_in_entry_order = sorted(
            run_reference_sql(awkward_dir, "stream_disposition")
        )
        assert get_preview(disposition) == [row[1:] for row in rows_in_entry_order[:10]]
        counts = [row[1] for row in run_reference_sql(awkward_dir, "top_terms_with_ci")]
        assert [row[1] for row in get_preview(safety_report)] == sorted(
            counts, reverse=True
        )

    def test_missing_input_column_fails_before_writing_output(
        self, spark, tmp_path, output
    ):
        data_dir = write_tables(tmp_path / "input")
        incomplete = build_arrow_table("questions", []).drop_columns("question")
        pq.write_table(incomplete, f"{data_dir}/questions.parquet")
        with pytest.raises(SchemaError, match="questions: column question is missing"):
            reporting_run.run(Domains(spark, data_dir), output)
        assert not output.exists()


class TestQuarantine:
    def test_invalid_records_are_quarantined_with_all_columns(
        self, spark, tmp_path, output
    ):
        data_dir = write_tables(tmp_path / "input", dm=[{"usubjid": "a"}])
        ex = build_arrow_table("ex", [{"usubjid": "a"}, {"usubjid": "b"}])
        ex = ex.append_column("lot.no", pa.array(["L1", "L2"]))
        ex = ex.append_column("STATUS", pa.array(["open", "closed"]))
        pq.write_table(ex, f"{data_dir}/ex.parquet")
        intake.validate_domains(Domains(spark, data_dir), output)

        (location,) = StoredTable(output / "ex_checked").locations()
        columns = ["usubjid", "`lot.no`", "source_status", "status"]
        passed, quarantined = (
            collect_sorted_rows(
                spark.read.parquet(f"{location}/outcome={outcome}"), *columns
            )
            for outcome in ("passed", "quarantined")
        )
        assert passed == [("a", "L1", "open", "ok")]
        assert quarantined == [("b", "L2", "closed", "unknown_subject")]

    def test_malformed_lines_keep_their_raw_text(self, spark, output):
        # The malformed line is synthetic.
        lines = table(
            spark, "ae_export_lines", [{"line_text": "1,a,,,,,"}, {"line_text": '1,"a'}]
        )
        intake.load_delivered_events(
            Domains(spark, "", {"ae_export_lines": lines}), output
        )
        stored = StoredTable(output / "delivered_events").read()
        assert collect_sorted_rows(
            stored, "outcome", "status", "aeseq", "line_text"
        ) == [
            ("passed", "ok", 1, None),
            ("quarantined", "bad_shape", None, '1,"a'),
        ]

    def test_rejected_filters_keep_their_raw_text(self, spark, empty_dir, output):
        texts = ["{}", '{"target_column":"AESEV","filter_value":"mild"}']
        specs = table(spark, "filter_specs", [{"spec_json": text} for text in texts])
        cohorts.run_filter_specs(
            Domains(spark, empty_dir, {"filter_specs": specs}), output
        )
        rejected = StoredTable(output / cohorts.REJECTED_SPECS).read()
        assert collect_sorted_rows(rejected) == [(1, "{}", "incomplete")]


class TestMerges:
    def test_merge_handles_out_of_order_and_replayed_amendments(
        self, spark, awkward_dir, output
    ):
        adae, amendments = Domains(spark, awkward_dir).load("adae", "ae_amendments")
        store = event_store.EventStore(output)
        store.start_from(adae)
        store.merge(amendments.filter("year(amended_at) = 2024"))
        store.merge(amendments.filter("year(amended_at) < 2024"))
        assert store.changes(amendments).isEmpty()
        store.start_from(adae)
        store.merge(amendments)
        assert_same_rows(
            store.read().collect(),
            run_reference_sql(awkward_dir, "merge_event_amendments"),
        )

    def test_rerun_merges_new_and_updated_events(self, spark, output):
        def run(events):
            tables = {
                "adae": events,
                "ae_amendments": [{"row_id": 3, "aeterm": "amended"}],
            }
            inputs = {
                name: table(spark, name, records) for name, records in tables.items()
            }
            merged = event_store.run(Domains(spark, "", inputs), output)
            return collect_sorted_rows(merged, "row_id", "aeterm", "origin")

        assert run([{"aeterm": "a"}]) == [
            (1, "a", "original"),
            (3, "amended", "inserted"),
        ]
        updated_events = [{"aeterm": term} for term in "Abc"]
        expected = [
            (1, "A", "original"),
            (2, "b", "original"),
            (3, "amended", "updated"),
        ]
        assert run(updated_events) == run(updated_events) == expected

    def test_each_load_is_applied_once_and_writes_only_changes(
        self, spark, awkward_dir, output
    ):
        domains = Domains(spark, awkward_dir)
        subject_refresh.run(domains, output, LOAD_CUT_OFFS[:2])
        subject_refresh.run(domains, output, LOAD_CUT_OFFS[2:])
        refreshed = subject_refresh.run(domains, output, LOAD_CUT_OFFS)
        assert_same_rows(
            refreshed.collect(), run_reference_sql(awkward_dir, "refresh_subject_level")
        )

        stored = subject_refresh.SubjectDatesTable(output / subject_refresh.TABLE)
        assert stored.applied_cut_offs() == list(LOAD_CUT_OFFS)
        initial_count, *delta_counts = (
            spark.read.parquet(path).count() for path in stored.table.parts()
        )
        assert (
            len(delta_counts) == 2
            and max(delta_counts) < initial_count == domains["dm"].count()
        )
