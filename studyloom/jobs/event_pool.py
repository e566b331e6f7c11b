"""Pooling job: combine amended events and a second supplier's CSV lines into one event table."""

from pyspark.sql import DataFrame

from studyloom.jobs.intake import load_delivered_events
from studyloom.plans.amendments import apply_amendments
from studyloom.plans.pooling import pool_events
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.stored import StoredTable

INPUTS = ("adae", "ae_amendments", "dm", "ae_export_lines")
TABLE = "pooled_events"


def run(domains: Domains, output: Folder) -> DataFrame:
    """Publish both suppliers' adverse events as one table, quarantining malformed lines."""
    adae, amendments, dm, _ = domains.load(*INPUTS)
    parsed_lines = load_delivered_events(domains, output)
    pooled = pool_events(apply_amendments(adae, amendments), parsed_lines, dm)
    return StoredTable(output / TABLE).replace(pooled)
