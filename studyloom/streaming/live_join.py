"""Live tables built on stream-stream joins, which keep the rows of both feeds in state."""

from pyspark.sql.streaming import StreamingQuery

from studyloom.session import overridden
from studyloom.streaming.live_table import LiveTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"
CHANGE_LOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class LiveJoin(LiveTable):
    """A live table with state store defaults tuned for joins. Session settings take precedence."""

    @classmethod
    def of(cls, table: LiveTable) -> "LiveJoin":
        return cls(table.spark, table.writer, table.read, table.sizing)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        conf, defaults = self.spark.conf, {}
        if "RocksDB" in conf.get(STATE_STORE_SETTING, "RocksDB"):
            # One database per partition instead of four. An existing checkpoint keeps its format.
            defaults[STATE_FORMAT_SETTING] = "3"
        if trigger.get("availableNow"):
            # The stream stops before Spark snapshots its state in the background, so changelog
            # checkpointing would replay all earlier rows into the database on every start.
            defaults[CHANGE_LOG_SETTING] = "false"
        unset_defaults = {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }
        with overridden(self.spark, unset_defaults):
            return super()._start(**trigger)
