"""End-to-end CLI tests, from argument parsing to published tables."""

import pytest

from studyloom.cli import main
from studyloom.sources.stored import CsvTable, KeyedTable, StoredTable
from tests.support import collect_sorted_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_can_be_chained_and_rerun_overwrites_outputs(tmp_path, output, capsys):
    def run(command, reason, *options):
        form = {
            "study": "S1",
            "patnum": "7",
            "it_dsdecod": reason,
            "it_dsstdat": "1-2-2023",
        }
        data_dir = write_tables(
            tmp_path / command / reason,
            ds_raw=[form],
            dm=[{"usubjid": "1-7", "actarm": "Placebo"}],
            adae=[
                {
                    "usubjid": "1-7",
                    "actarm": "Placebo",
                    "aeterm": "RASH",
                    "trtemfl": "Y",
                }
            ],
        )
        main([command, "--input", data_dir, "--output", output.path, *options])

    run("disposition", "Randomized", "--builtin-terminology")
    run("disposition", "Dead", "--builtin-terminology")
    assert collect_sorted_rows(StoredTable(output / "ds").read(), "dsdecod") == [
        ("DEATH",)
    ]
    assert collect_sorted_rows(CsvTable(output / "ds_csv").read(), "dsdecod") == [
        ("DEATH",)
    ]

    run("subject-level", "Uncoded", "--disposition", (output / "ds").path)
    assert str(StoredTable(output / "adsl").read().first().lstavldt) == "2023-01-02"
    run("safety-report", "Uncoded", "--subjects", (output / "adsl").path)
    assert StoredTable(output / "teae_summary").read().first().Placebo == "1 (100%)"
    assert "teae_records" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "published"),
    [
        (["run-all", "--stop-after", "1"], "ds_log"),
        (["export-forms"], "forms_csv"),
        (["snapshot-vitals"], "vs_snapshot"),
        (["refresh-subjects", "2024-01-01"], "subject_dates"),
        (["learn-router"], "question_router/model"),
        (["suggest-codes"], "ds_codes/review_list"),
        (["suggest-classes"], "organ_classes/review_list"),
        (["dropout-risk"], "dropout/risks"),
        (["route-with-model", "--model", "operator:concat"], "model_filters"),
        (["query", "follow_up_gaps"], "follow_up_gaps"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_commands_publish_their_tables(empty_dir, output, arguments, published):
    main([*arguments, "--input", empty_dir, "--output", output.path])
    assert StoredTable(output / published).exists()


def test_stream_starts_before_any_input_files_arrive(empty_dir, tmp_path, output):
    path_args = [
        "--input",
        empty_dir,
        "--output",
        output.path,
        "--landing",
        f"{tmp_path}/landing",
    ]
    main(["stream", "first_dose", *path_args])
    assert KeyedTable(output / "first_dose", ["usubjid"]).read().isEmpty()


def test_missing_input_exits_with_clear_error(tmp_path, output):
    with pytest.raises(SystemExit, match="studyloom: Neither .*ds_raw.parquet"):
        main(["disposition", "--input", str(tmp_path), "--output", output.path])
    assert not output.exists()


def test_ask_prints_answer_to_stdout(awkward_dir, capsys):
    main(["ask", "--input", awkward_dir, "any dizziness?"])
    assert "DIZZINESS" in capsys.readouterr().out


def test_accepts_csv_inputs_with_only_required_columns(tmp_path, output, capsys):
    events = "USUBJID,ACTARM,AESOC,AETERM,AESEV,TRTEMFL\n1-7,Placebo,SKIN,RASH,MILD,Y\n"
    (tmp_path / "adae.csv").write_text(events)
    (tmp_path / "dm.csv").write_text("USUBJID,ACTARM\n1-7,Placebo\n1-8,Placebo\n")
    main(["ask", "--input", str(tmp_path), "any rash?"])
    assert "[1-7]" in capsys.readouterr().out
    main(["safety-report", "--input", str(tmp_path), "--output", output.path])
    assert StoredTable(output / "teae_summary").read().first().Total == "1 (50%)"
