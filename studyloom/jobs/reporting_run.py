"""Resumable end-to-end reporting pipeline, from raw forms to cohort query results."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from studyloom.jobs import cohorts, disposition, safety_report, subject_level
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.lookups import create_literal_table
from studyloom.sources.stored import CommitLog, StoredTable

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "step_no int, output_name string, n_rows bigint, attempt int"

_log = logging.getLogger(__name__)


class RunIdConflictError(ValueError):
    """Raised when a run id is reused with different inputs, to avoid mixing their outputs."""


def _steps(domains: Domains, output: Folder) -> dict[str, Callable[[], DataFrame]]:
    """Return the steps in order. Each reads its upstream dependencies from published outputs."""
    adae = domains["adae"]
    read_ds = StoredTable(output / disposition.TABLE).read
    read_adsl = StoredTable(output / subject_level.TABLE).read

    def publish_top_terms_and_log() -> DataFrame:
        adsl = read_adsl()
        top_terms = safety_report.publish_top_terms(adae, adsl, output)
        input_names = safety_report.InputNames(subjects=subject_level.TABLE)
        safety_report.publish_log(adae, adsl, top_terms, output, input_names)
        return top_terms

    return {
        "build_disposition": lambda: disposition.run(domains, output),
        "build_subject_level": lambda: subject_level.run(domains, output, read_ds()),
        "teae_summary": lambda: safety_report.publish_report(adae, read_adsl(), output),
        "severity_distribution": lambda: safety_report.publish_severity(adae, output),
        "top_terms_with_ci": publish_top_terms_and_log,
        "answer_questions": lambda: cohorts.run(domains, output),
    }


def run(
    domains: Domains,
    output: Folder,
    run_id: str = "default",
    stop_after: int | None = None,
) -> DataFrame:
    """Run the four reporting jobs in order and return the manifest of completed steps.

    A step is complete only once all its files are written. Rerunning with the same ``run_id``
    skips completed steps; a new id reruns them all. ``stop_after`` stops the run after the given
    step number, for example to inspect the subject table before generating reports.
    """
    domains.load(*disposition.INPUTS, *subject_level.INPUTS, *cohorts.INPUTS)
    commit_log = CommitLog(output / "_runs" / run_id)
    input_root = domains.root.rstrip("/")
    initial_progress = {
        "input": input_root,
        "attempt": 0,
        "finished": [],
        "is_complete": False,
    }
    progress = commit_log.latest() or initial_progress
    if progress["input"] != input_root:
        raise RunIdConflictError(
            f"Run {run_id} read {progress['input']}; choose another run id"
        )
    completed_steps = progress["finished"]

    def build_manifest() -> DataFrame:
        return create_literal_table(domains.spark, completed_steps, _MANIFEST_SCHEMA)

    if progress["is_complete"]:
        _log.warning(
            "Run %s is complete already; use a new run id to process new data", run_id
        )
        return build_manifest()
    progress["attempt"] += 1
    commit_log.record(progress)
    _log.info("Run %s starts at step %d", run_id, len(completed_steps) + 1)

    steps = list(_steps(domains, output).items())
    for name, publish in steps[len(completed_steps) : stop_after]:
        completed_steps.append(
            [len(completed_steps) + 1, name, publish().count(), progress["attempt"]]
        )
        commit_log.record(progress)
    if len(completed_steps) == len(steps):
        StoredTable(output / MANIFEST).replace(build_manifest(), run_id=run_id)
        commit_log.record({**progress, "is_complete": True})
    return build_manifest()
