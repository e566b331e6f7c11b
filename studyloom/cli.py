"""Command-line interface for running jobs, live tables and queries."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import wraps
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from studyloom.jobs import (
    cohorts,
    disposition,
    event_analysis,
    event_pool,
    event_store,
    extract_report,
    intake,
    reporting_run,
    safety_report,
    subject_level,
    subject_refresh,
    vitals_snapshot,
)
from studyloom.models import coding, dropout, language_model
from studyloom.queries import catalog
from studyloom.session import build_session
from studyloom.sources.domains import CsvOptions, Domains
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import builtin_terminology
from studyloom.sources.schemas import SchemaError
from studyloom.sources.stored import StoredTable
from studyloom.streaming.catalog import LIVE_TABLES, open_live_table

Options = argparse.Namespace
Job = Callable[[Domains, Folder, Options], DataFrame]

# Jobs that only require their inputs and an output folder.
_JOBS_WITHOUT_OPTIONS = {
    "cohorts": cohorts.run,
    "filter-specs": cohorts.run_filter_specs,
    "validate-domains": intake.validate_domains,
    "validate-forms": intake.validate_forms,
    "load-delivered-events": intake.load_delivered_events,
    "export-forms": intake.exchange_forms,
    "deduplicate-vitals": intake.deduplicate_vitals,
    "merge-amendments": event_store.run,
    "event-history": event_store.publish_history,
    "pool-events": event_pool.run,
    "event-analysis": event_analysis.run,
}


def _ignore_options(job: Callable[[Domains, Folder], DataFrame]) -> Job:
    @wraps(job)
    def wrapper(domains: Domains, output: Folder, _options: Options) -> DataFrame:
        return job(domains, output)

    return wrapper


def _run_disposition(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Publish the disposition table as Parquet and CSV, with its log and the uncoded terms."""
    disposition.run(
        domains, output, options.legacy_missing_reasons, options.skip_day_zero
    )
    return _show_log(output / disposition.LOG)


def _run_subject_level(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Publish the subject-level table as Parquet and CSV, with its log."""
    subject_level.run(
        domains, output, _read_published_table(domains.spark, options.disposition)
    )
    return _show_log(output / subject_level.LOG)


def _run_safety_report(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Publish the treatment-emergent adverse event report, with its figure data and log."""
    if (events := _read_published_table(domains.spark, options.events)) is None:
        (events,) = domains.load_with(adae=safety_report.EVENT_COLUMNS)
    if (subjects := _read_published_table(domains.spark, options.subjects)) is None:
        (subjects,) = domains.load_with(dm=safety_report.SUBJECT_COLUMNS)
    input_names = safety_report.InputNames(
        options.events or "adae", options.subjects or "dm"
    )
    safety_report.run(events, subjects, output, input_names)
    return _show_log(output / safety_report.LOG)


def _run_extract_report(
    domains: Domains, output: Folder, _options: Options
) -> DataFrame:
    """Publish the safety report and the standing cohorts from extracts without record ids."""
    extract_report.run(*safety_report.load_inputs(domains), output)
    return _show_log(output / safety_report.LOG)


def _run_all(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Run the disposition, subject-level, safety and cohort jobs, resuming after any stop."""
    return reporting_run.run(domains, output, options.run_id, options.stop_after)


def _snapshot_vitals(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Publish vital signs by study and load year, or replace one study."""
    return vitals_snapshot.run(domains, output, options.study)


def _refresh_subjects(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Merge incremental loads into the stored first-dose and last-alive dates."""
    return subject_refresh.run(domains, output, options.cut_offs)


def _train_router(domains: Domains, output: Folder, _options: Options) -> DataFrame:
    """Train a model on reviewed questions to route each question to a filter."""
    return coding.train_question_router(
        domains["questions"], output / "question_router"
    )


def _suggest_codes(domains: Domains, output: Folder, _options: Options) -> DataFrame:
    """Suggest standard disposition terms for uncoded forms."""
    dictionary = disposition.load_dictionary(domains)
    return coding.suggest_disposition_codes(
        domains["ds_raw"], dictionary, output / "ds_codes"
    )


def _suggest_classes(domains: Domains, output: Folder, _options: Options) -> DataFrame:
    """Suggest organ classes for uncoded adverse events."""
    return coding.suggest_organ_class(domains["adae"], output / "organ_classes")


def _predict_dropout_risk(
    domains: Domains, output: Folder, _options: Options
) -> DataFrame:
    """Predict which subjects will discontinue treatment before week 24."""
    return dropout.publish_dropout_risk(
        *domains.load("dm", "adae", "vs"), output / "dropout"
    )


def _route_with_model(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Route each question to a filter using a language model, resuming any interrupted run."""
    policy = language_model.RequestPolicy(
        timeout_seconds=options.timeout,
        tasks=options.tasks,
        requests_per_task=options.per_task,
    )
    model = language_model.LanguageModel(options.model, resolve_name(options.model))
    replies = output / "model_replies"
    routed = language_model.route_with_language_model(
        domains["questions"], model, replies, policy
    )
    return StoredTable(output / "model_filters").replace(routed)


def _run_stream(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Update a live table from the landing folder, either once or continuously."""
    landing = Folder(domains.spark, options.landing)
    live_table = open_live_table(options.table, domains, landing, output)
    if options.every:
        live_table.follow(options.every).awaitTermination()
    else:
        live_table.catch_up()
    return live_table.read()


def _run_query(domains: Domains, output: Folder, options: Options) -> DataFrame:
    """Run a query and publish the result under the query's name."""
    result = catalog()[options.name](domains.spark, domains.root)
    return StoredTable(output / options.name).replace(result)


def _answer_questions(domains: Domains, _output: None, options: Options) -> DataFrame:
    """Answer ad hoc questions about adverse events without writing any output."""
    return cohorts.answer_questions(
        *domains.load_with(adae=cohorts.EVENT_COLUMNS), options.questions
    )


def _read_published_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a table published by a job, falling back to plain Parquet."""
    if path is None:
        return None
    table = StoredTable(Folder(spark, path))
    return table.read() if table.exists() else spark.read.parquet(path)


def _show_log(folder: Folder) -> DataFrame:
    log = StoredTable(folder)
    for name, value in log.notes().items():
        if name != "preview":
            print(f"{name}: {json.dumps(value)}")
    metrics = log.read()
    return metrics.orderBy(*metrics.columns)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler."""
    parser = argparse.ArgumentParser(prog="studyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, job: Job, uses_terminology: bool = False, writes_output: bool = True
    ) -> Callable[..., argparse.Action]:
        """Register a subcommand and return its ``add_argument`` method."""
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, output=None, builtin_terminology=False)
        add = subparser.add_argument
        add(
            "--input", required=True, help="folder of input tables, or catalog:DATABASE"
        )
        add(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        add(
            "--number-csv-rows",
            action="store_true",
            help="make row_id from the records' order",
        )
        add(
            "--csv-received-at",
            type=datetime.fromisoformat,
            help="received_at, if CSV lacks it",
        )
        add(
            "--single-line-csv", action="store_true", help="no field holds a line break"
        )
        if writes_output:
            add(
                "--output",
                required=True,
                help="folder under which the results are published",
            )
        if uses_terminology:
            add(
                "--builtin-terminology",
                action="store_true",
                help="code with the built-in lists",
            )
        return add

    add = add_command("run-all", _run_all, uses_terminology=True)
    add(
        "--run-id",
        default="default",
        help="a known id resumes that run; a new one starts over",
    )
    add(
        "--stop-after",
        type=int,
        choices=range(1, 7),
        help="end the run after this step",
    )
    add = add_command("disposition", _run_disposition, uses_terminology=True)
    add(
        "--skip-day-zero",
        action="store_true",
        help="count the day before day 1 as day -1",
    )
    add(
        "--legacy-missing-reasons",
        action="store_true",
        help="give missing reasons a code too",
    )
    add = add_command("subject-level", _run_subject_level, uses_terminology=True)
    add(
        "--disposition",
        metavar="TABLE",
        help="a published disposition table (default: the forms)",
    )
    add = add_command("safety-report", _run_safety_report)
    add(
        "--subjects",
        metavar="TABLE",
        help="a published subject table (default: demographics)",
    )
    add(
        "--events",
        metavar="TABLE",
        help="a published event table (default: the adverse events)",
    )
    add_command("extract-report", _run_extract_report)
    for name, job in _JOBS_WITHOUT_OPTIONS.items():
        add_command(
            name, _ignore_options(job), uses_terminology=job is intake.validate_forms
        )
    add = add_command("ask", _answer_questions, writes_output=False)
    add("questions", nargs="+", metavar="QUESTION")
    add = add_command("snapshot-vitals", _snapshot_vitals)
    add("--study", help="replace only this study")
    add = add_command("refresh-subjects", _refresh_subjects, uses_terminology=True)
    add(
        "cut_offs",
        nargs="+",
        type=datetime.fromisoformat,
        help="the end of each new load",
    )
    add_command("learn-router", _train_router)
    add_command("suggest-codes", _suggest_codes, uses_terminology=True)
    add_command("suggest-classes", _suggest_classes)
    add_command("dropout-risk", _predict_dropout_risk)
    add = add_command("route-with-model", _route_with_model)
    add(
        "--model",
        metavar="MODULE:FUNCTION",
        required=True,
        help="the function that replies",
    )
    policy = language_model.RequestPolicy()
    add(
        "--timeout",
        type=float,
        default=policy.timeout_seconds,
        help="seconds to wait for a reply",
    )
    add(
        "--tasks",
        type=int,
        help="tasks that send requests (default: one for each core)",
    )
    add(
        "--per-task",
        type=int,
        default=policy.requests_per_task,
        help="open requests in a task",
    )
    add = add_command("stream", _run_stream, uses_terminology=True)
    add("table", choices=LIVE_TABLES)
    add(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per feed",
    )
    add(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '1 minute'",
    )
    add = add_command("query", _run_query)
    add("name", choices=catalog(), metavar="NAME", help="one of: %(choices)s")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("studyloom").setLevel(logging.INFO)
    settings = {
        key: value for key, _, value in (entry.partition("=") for entry in options.conf)
    }
    spark = build_session(f"studyloom {options.command}", settings=settings)
    terminology = builtin_terminology(spark) if options.builtin_terminology else None
    output = Folder(spark, options.output) if options.output else None
    # Synthetic row ids are safe when no output is written.
    number_rows = options.number_csv_rows or output is None
    csv = CsvOptions(number_rows, options.csv_received_at, options.single_line_csv)
    try:
        result = options.job(
            Domains(spark, options.input, terminology, csv), output, options
        )
    except (FileNotFoundError, SchemaError, reporting_run.RunIdConflictError) as error:
        sys.exit(f"studyloom: {error}")
    result.show(truncate=80)
