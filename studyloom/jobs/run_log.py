"""Run logs that record what each job produced."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from studyloom.sources.folders import Folder
from studyloom.sources.stored import StoredTable

PREVIEW_ROWS = 10


def write_run_log(
    folder: Folder,
    metrics: DataFrame,
    *,
    inputs: Sequence[str],
    outputs: Sequence[str],
    columns: Sequence[str],
    preview: DataFrame | None = None,
) -> DataFrame:
    """Write a job's quality metrics with its run timestamp, lineage and an optional row preview."""
    return StoredTable(folder).replace(
        metrics,
        run_at=datetime.now(UTC).isoformat(timespec="seconds"),
        inputs=list(inputs),
        outputs=list(outputs),
        columns=list(columns),
        preview=(
            []
            if preview is None
            else [row.asDict() for row in preview.take(PREVIEW_ROWS)]
        ),
    )
