"""Event analysis, event pooling and extract report tests with hand-computed expected values."""

from datetime import date

import pytest

from studyloom.cli import main
from studyloom.jobs import event_analysis, event_pool, extract_report, safety_report
from studyloom.operators.skew import GROUP_ROWS_SETTING
from studyloom.plans.event_analysis import OCCURRENCE_FLAGS, build_event_analysis
from studyloom.sources.domains import Domains
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.schemas import SchemaError
from studyloom.sources.stored import CsvTable, StoredTable
from tests.support import get_physical_plan, collect_sorted_rows, table, write_tables

RASH = {
    "usubjid": "a",
    "actarm": "Placebo",
    "aesoc": "SKIN",
    "aeterm": "RASH",
    "trtemfl": "Y",
}
SUBJECT = {"usubjid": "a", "actarm": "Placebo", "rfxstdtc": "2023-04-07T08:00"}


class TestEventAnalysis:
    @staticmethod
    def derive(spark, events, *columns):
        result = build_event_analysis(
            table(spark, "adae", events), table(spark, "dm", [SUBJECT])
        )
        return [row[1:] for row in collect_sorted_rows(result, "row_id", *columns)]

    def test_partial_onset_is_imputed_to_treatment_start_or_first_day_of_period(
        self, spark
    ):
        onsets = {
            "2023-04-06T10:00": (date(2023, 4, 6), None, 0),
            "2023-04": (date(2023, 4, 7), "D", 1),
            "2023-05": (date(2023, 5, 1), "D", 25),
            "2023": (date(2023, 4, 7), "M", 1),
            "2024": (date(2024, 1, 1), "M", 270),
        }
        invalid_onsets = [
            None,
            "",
            "0000",
            "2023-13",
            "2023-4",
            "2023\n",
            "2023-02-30",
            "2023---07",
        ]
        onsets |= dict.fromkeys(invalid_onsets, (None, None, None))
        events = [{**RASH, "aestdtc": text} for text in onsets]
        assert self.derive(spark, events, "astdt", "astdtf", "astdy") == list(
            onsets.values()
        )

    def test_duration_is_inclusive_and_null_when_below_one_day(self, spark):
        durations = {
            "2023-04-09": 3,
            "2023-04-07": 1,
            "2023-04-06": None,
            "2023-05": None,
        }
        events = [{**RASH, "aestdtc": "2023-04", "aeendtc": text} for text in durations]
        assert self.derive(spark, events, "adurn") == [
            (days,) for days in durations.values()
        ]

    @pytest.mark.parametrize("max_group_rows", ["2", "100"])
    def test_first_occurrence_flags_order_by_onset_then_row_id(
        self, spark, configure, max_group_rows
    ):
        configure(GROUP_ROWS_SETTING, max_group_rows)
        cases = [
            ({"aestdtc": None}, (None, None, None)),
            ({"aestdtc": "2023-01-01", "trtemfl": "N"}, (None, None, None)),
            ({"aestdtc": "2023-01-01", "usubjid": None}, (None, None, None)),
            ({"aestdtc": "2023-06-01"}, (None, "Y", "Y")),
            ({"aestdtc": "2023-06-01"}, (None, None, None)),
            ({"aestdtc": None, "aeterm": "ITCH"}, (None, None, "Y")),
            ({"aestdtc": "2023-05", "aesoc": None}, ("Y", "Y", "Y")),
        ]
        events = [{**RASH, **overrides} for overrides, _ in cases]
        assert self.derive(spark, events, *OCCURRENCE_FLAGS) == [
            flags for _, flags in cases
        ]

    def test_join_and_occurrence_flags_share_one_shuffle(
        self, spark, programme_dir, configure
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        result = build_event_analysis(*Domains(spark, programme_dir).load("adae", "dm"))
        assert get_physical_plan(result).count("Exchange") == len(event_analysis.INPUTS)

    def test_rerun_overwrites_table_and_csv(self, spark, tmp_path, output):
        for term in ("RASH", "ITCH"):
            data_dir = write_tables(
                tmp_path / term, adae=[{**RASH, "aeterm": term}], dm=[SUBJECT]
            )
            published = event_analysis.run(Domains(spark, data_dir), output)
        assert collect_sorted_rows(published, "aeterm", "trtsdt") == [
            ("ITCH", date(2023, 4, 7))
        ]
        assert collect_sorted_rows(
            CsvTable(output / event_analysis.CSV).read()
        ) == collect_sorted_rows(published)


def test_pooling_keeps_latest_line_per_record_and_quarantines_malformed_lines(
    spark, tmp_path, output
):
    # Synthetic data; the last line is intentionally truncated.
    lines = [
        ("1.csv", "1,a,COUGH,LUNG,MILD,2023-05-01,Y"),
        ("2.csv", "1,a,COUGH,LUNG,NA,2023-05-01,Y"),
        ("2.csv", "NA,a,FEVER,BODY,MILD,2023-05-02,Y"),
        ("2.csv", "NA,a,FEVER,BODY,MILD,2023-05-02,Y"),
        ("2.csv", "1,stranger,COUGH,LUNG,MILD,2023-05-01,Y"),
        ("2.csv", "2,a,COU"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        dm=[SUBJECT],
        adae=[RASH, RASH],
        ae_amendments=[
            {**RASH, "row_id": 1, "aesev": "SEVERE"},
            {"row_id": 2, "is_deleted": True},
        ],
        ae_export_lines=[
            {"file_name": name, "line_text": text} for name, text in lines
        ],
    )
    pooled = event_pool.run(Domains(spark, data_dir), output)
    assert collect_sorted_rows(
        pooled, "source", "source_id", "actarm", "aesev", "file_name", "n_lines"
    ) == [
        ("main", 1, "Placebo", "SEVERE", None, None),
        ("supplier", 2, "Placebo", None, "2.csv", 2),
        ("supplier", 3, "Placebo", "MILD", "2.csv", 1),
        ("supplier", 4, "Placebo", "MILD", "2.csv", 1),
        ("supplier", 5, None, "MILD", "2.csv", 1),
    ]
    quarantined = (
        StoredTable(output / "delivered_events")
        .read()
        .filter("outcome = 'quarantined'")
    )
    assert collect_sorted_rows(quarantined, "line_text", "status") == [
        ("2,a,COU", "bad_shape")
    ]


@pytest.mark.parametrize(
    ("command", "published"),
    [("pool-events", event_pool.TABLE), ("event-analysis", event_analysis.TABLE)],
)
def test_safety_report_accepts_published_event_table(
    tmp_path, output, command, published
):
    data_dir = write_tables(tmp_path / "data", adae=[RASH], dm=[SUBJECT])
    main([command, "--input", data_dir, "--output", output.path])
    dm_dir = write_tables(tmp_path / "dm", dm=[SUBJECT])
    events_path = (output / published).path
    main(
        [
            "safety-report",
            "--input",
            dm_dir,
            "--output",
            output.path,
            "--events",
            events_path,
        ]
    )
    assert StoredTable(output / safety_report.REPORT).read().first().Total == "1 (100%)"
    assert StoredTable(output / safety_report.LOG).notes()["inputs"] == [
        events_path,
        "dm",
    ]


class TestExtractReport:
    NAMES = safety_report.InputNames("events", "subjects")

    @pytest.fixture
    def extracts(self, spark):
        events = table(spark, "adae", [{**RASH, "aesev": "Moderate"}] * 2)
        arms = [
            ("a", "Placebo"),
            ("a", "Low Dose"),
            ("b", "Low Dose"),
            ("c", "Screen Failure"),
        ]
        subjects = create_literal_table(spark, arms, "usubjid string, actarm string")
        return events.select(*safety_report.EVENT_COLUMNS), subjects

    def test_subject_in_two_arms_is_counted_once_in_total(self, extracts, output):
        cells = extract_report.run(*extracts, output, self.NAMES)
        assert collect_sorted_rows(cells, "actarm", "cell") == [
            (None, "1 (50%)"),
            ("Placebo", "1 (100%)"),
        ]
        assert StoredTable(output / safety_report.TOP_TERMS).read().first().denom == 2
        log = StoredTable(output / safety_report.LOG)
        assert ("population", None, 2) in collect_sorted_rows(log.read())
        assert log.notes()["inputs"] == ["events", "subjects"]
        members = StoredTable(output / extract_report.COHORT_SUBJECTS).read()
        assert collect_sorted_rows(members) == [("AESEV", "MODERATE", "a")]

    def test_missing_column_fails_before_writing_output(self, extracts, output):
        events, subjects = extracts
        with pytest.raises(
            SchemaError, match="Table subjects: column actarm is missing"
        ):
            extract_report.run(events, subjects.drop("actarm"), output, self.NAMES)
        assert not output.exists()
