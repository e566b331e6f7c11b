"""Streaming sinks with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from studyloom.session import apply_defaults, is_local, overridden
from studyloom.sources.folders import Folder
from studyloom.sources.stored import KeyedTable, StoredTable, Transform
from studyloom.streaming.sizing import TaskSizing

# Late records are always accepted, so state is unbounded and is kept on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A configured stream writer and a reader for the table that it maintains."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    sizing: TaskSizing | None = None

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        # A feed's scan uses the settings of the session that opened it, not the stream's clone.
        with overridden(self.spark, self.sizing.scan_settings() if self.sizing else {}):
            self._start(availableNow=True).awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def shown_as(self, transform: Transform) -> "LiveTable":
        """Return a copy that applies ``transform`` on every read."""
        return replace(self, read=lambda: transform(self.read()))

    def sized_by(self, sizing: TaskSizing) -> "LiveTable":
        """Return a copy whose parallelism is determined by ``sizing``."""
        return replace(self, sizing=sizing)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, which clones the session's settings, then restore those settings.

        State partitions cannot be coalesced like a shuffle, and Spark's default of 200 overloads a
        single machine. Local mode uses one partition per core unless the session sets a value.
        """
        defaults = dict(_STATE_DEFAULTS)
        if is_local(self.spark):
            n_cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(n_cores)
        with _START_LOCK:
            applied_keys = apply_defaults(self.spark, defaults)
            try:
                with overridden(
                    self.spark, self.sizing.state_settings() if self.sizing else {}
                ):
                    return self.writer.trigger(**trigger).start()
            finally:
                for key in applied_keys:
                    self.spark.conf.unset(key)


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed. Spark retries the last one after a failure."""
    return batch_id <= table.notes().get("batch_id", -1)


def for_each_batch(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` for each batch not yet committed to ``table``.

    The callback's last write must record ``batch_id`` in the table's notes.
    The checkpoint is stored in the table's folder, so that the two are moved or restored together.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            # Spark commits the stream's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch_once)
    return writer.option("checkpointLocation", (table.folder / "_checkpoint").path)


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Transform = lambda batch_df: batch_df,
    like: DataFrame | None = None,
) -> LiveTable:
    """Apply ``transform`` to each batch and upsert the result into a keyed table.

    A new table starts empty, with the schema of ``like`` if given, else of the transformed stream.
    """
    table.create_if_absent((transform(stream_df) if like is None else like).schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(transform(batch_df), batch_id=batch_id)

    return LiveTable(
        stream_df.sparkSession,
        for_each_batch(stream_df, table, upsert_batch),
        table.read,
    )


def append_stream(stream_df: DataFrame, folder: Folder) -> LiveTable:
    """Append every row to a Parquet table. Spark's file sink logs which files are committed."""
    data_folder = (folder / "rows").create()
    writer = stream_df.writeStream.format("parquet").options(
        path=data_folder.path, checkpointLocation=(folder / "_checkpoint").path
    )
    spark = stream_df.sparkSession
    return LiveTable(
        spark,
        writer,
        lambda: spark.read.schema(stream_df.schema).parquet(data_folder.path),
    )
