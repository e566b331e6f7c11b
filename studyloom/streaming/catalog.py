"""Registry of live tables with their streaming feeds and static inputs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import create_scratch_folder
from studyloom.streaming import safety, subjects, vitals
from studyloom.streaming.feeds import deliver, read_feed
from studyloom.streaming.live_table import LiveTable
from studyloom.streaming.sizing import TaskSizing


class LiveTableSpec(NamedTuple):
    """A live table definition. ``build`` takes the feeds, static tables, then output folder."""

    build: Callable[..., LiveTable]
    feeds: tuple[str, ...]
    standing: tuple[str, ...] = ()
    # The feed, if any, whose size determines the number of tasks.
    sized_by: str | None = None


_SUBJECTS_AND_TERMINOLOGY = ("dm", "study_ct", "manual_map")

LIVE_TABLES = {
    "disposition": LiveTableSpec(
        subjects.live_disposition, ("ds_raw",), _SUBJECTS_AND_TERMINOLOGY
    ),
    "first_dose": LiveTableSpec(subjects.live_first_dose, ("ex",)),
    "last_known_alive": LiveTableSpec(
        subjects.live_last_known_alive,
        ("vs", "adae", "ds_raw", "ex"),
        _SUBJECTS_AND_TERMINOLOGY,
    ),
    "teae_incidence": LiveTableSpec(safety.live_teae_incidence, ("adae",), ("dm",)),
    "amended_severity": LiveTableSpec(
        safety.live_amended_severity, ("ae_amendments",), ("adae",)
    ),
    "serious_event_alerts": LiveTableSpec(
        safety.live_serious_event_alerts, ("adae", "ex")
    ),
    "answers": LiveTableSpec(safety.live_answers, ("questions",), ("adae",)),
    "daily_vitals": LiveTableSpec(vitals.live_daily_vitals, ("vs",), sized_by="vs"),
}


def open_live_table(
    name: str, domains: Domains, landing: Folder, output: Folder
) -> LiveTable:
    """Open the live table ``output/<name>``, reading ``landing`` from its last checkpoint."""
    spec = LIVE_TABLES[name]
    feeds = (read_feed(landing, feed) for feed in spec.feeds)
    live_table = spec.build(*feeds, *domains.load(*spec.standing), output / name)
    if spec.sized_by is None:
        return live_table
    return live_table.sized_by(TaskSizing(landing / spec.sized_by, output / name))


def replay(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Replay stored tables through a new live table and return its final contents.

    The stream stops after each delivered batch and resumes from its checkpoint for the next.
    """
    domains = Domains(spark, data_dir)
    folder = create_scratch_folder(spark, "replay")
    tables = {feed: domains[feed] for feed in LIVE_TABLES[name].feeds}
    live_table = open_live_table(name, domains, folder / "landing", folder)
    for _ in deliver(tables, folder / "landing", n_batches):
        live_table.catch_up()
    return live_table.read()
