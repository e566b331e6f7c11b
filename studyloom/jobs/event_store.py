"""Maintain the stored adverse event table by upserting amendments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.plans.amendments import (
    get_latest_amendments,
    event_version_history,
    original_changes,
    build_initial_records,
    build_upserts,
)
from studyloom.sources.domains import Domains
from studyloom.sources.folders import Folder
from studyloom.sources.scratch import checkpoint_dataframe
from studyloom.sources.stored import KeyedTable, StoredTable

TABLE, HISTORY = "adae_current", "adae_history"


class EventStore:
    """Adverse event table keyed by ``row_id``. A merge writes only changed records."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, keys=["row_id"], lookup_key="row_id")

    def start_from(self, adae: DataFrame) -> None:
        """Create the table from the original events, or upsert new and changed ones on a rerun."""
        if not self.table.exists():
            self.table.replace(build_initial_records(adae))
        elif not (changes := self.original_changes(adae)).isEmpty():
            self.table.merge(changes.drop("old"))

    def original_changes(self, adae: DataFrame) -> DataFrame:
        """Return the upserts for the original events, each with its stored version in ``old``."""
        return checkpoint_dataframe(original_changes(self.table.read(), adae))

    def changes(self, amendments: DataFrame) -> DataFrame:
        """Return the upserts for the amendments, each with its stored version in ``old``."""
        return build_upserts(
            self.table.look_up(amendments), get_latest_amendments(amendments)
        )

    def merge(self, amendments: DataFrame) -> None:
        """Apply updates, inserts and deletes. Merges are idempotent and order-independent."""
        self.table.merge(self.changes(amendments).drop("old"))

    def read(self) -> DataFrame:
        """Return the current events, each with its ``origin`` and effective ``amendment_id``."""
        return (
            self.table.read()
            .filter(~F.col("is_deleted"))
            .drop("is_deleted", "amended_at")
        )


def run(domains: Domains, output: Folder) -> DataFrame:
    """Merge new or changed original events into the event store, then apply the amendments."""
    adae, amendments = domains.load("adae", "ae_amendments")
    store = EventStore(output / TABLE)
    store.start_from(adae)
    store.merge(amendments)
    return store.read()


def publish_history(domains: Domains, output: Folder) -> DataFrame:
    """Publish the audit trail containing every version of every adverse event."""
    history = event_version_history(*domains.load("adae", "ae_amendments"))
    return StoredTable(output / HISTORY).replace(history)
