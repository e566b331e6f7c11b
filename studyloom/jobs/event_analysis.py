"""Event-level job: build the event analysis table from adverse events and demographics."""

from pyspark.sql import DataFrame

from studyloom.plans.event_analysis import build_event_analysis
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.stored import CsvTable, StoredTable

INPUTS = ("adae", "dm")
TABLE = "event_analysis"
CSV = "event_analysis_csv"


def run(domains: Domains, output: Folder) -> DataFrame:
    """Publish the event-level analysis table as Parquet and CSV."""
    events = StoredTable(output / TABLE).replace(
        build_event_analysis(*domains.load(*INPUTS))
    )
    CsvTable(output / CSV).replace(events)
    return events
