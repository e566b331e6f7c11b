"""Task sizing for high-cardinality streams, where nearly every row has a distinct key.

Each task holds all its rows in hash tables many times larger than the input files. Adaptive query
execution does not split streaming tasks, so the task count must scale with the input size.
"""

import math
from dataclasses import dataclass

from studyloom.session import shuffle_partitions
from studyloom.sources.folders import Folder

# Session setting for how many bytes of input files one task aggregates in memory.
TASK_BYTES_SETTING = "spark.studyloom.feedBytesPerTask"
_DEFAULT_TASK_BYTES = str(8 * 1024 * 1024)

# RocksDB has one write buffer per state partition, 64 MB by default.
WRITE_BUFFER_SETTING = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
_DEFAULT_BUFFER_MB = 64
_MIN_BUFFER_MB = 4


@dataclass(frozen=True)
class TaskSizing:
    """Spark settings for a stream that reads the files in ``feed`` into the live ``table``."""

    feed: Folder
    table: Folder

    def scan_settings(self) -> dict[str, int]:
        """Return settings that cap the session's input split size at the bytes per task."""
        session_max_bytes = self.feed.spark._jconf.filesMaxPartitionBytes()
        return {
            "spark.sql.files.maxPartitionBytes": min(
                session_max_bytes, self._task_bytes
            )
        }

    def state_settings(self) -> dict[str, int]:
        """Return settings that raise the shuffle partition count if the first batch needs more.

        Spark cannot repartition state, so a resumed stream keeps its partition count. Write buffers
        shrink to share the memory that the session's partition count would have used.
        """
        spark = self.feed.spark
        session_partitions = shuffle_partitions(spark)
        existing_partitions = sum(
            name.isdigit() for name in (self.table / "_checkpoint/state/0").names()
        )
        required_partitions = existing_partitions or math.ceil(
            self.feed.size() / self._task_bytes
        )
        if required_partitions <= session_partitions:
            return {}
        settings = {"spark.sql.shuffle.partitions": required_partitions}
        if spark.conf.get(WRITE_BUFFER_SETTING, None) is None:
            buffer_mb = _DEFAULT_BUFFER_MB * session_partitions // required_partitions
            settings[WRITE_BUFFER_SETTING] = max(buffer_mb, _MIN_BUFFER_MB)
        return settings

    @property
    def _task_bytes(self) -> int:
        return int(self.feed.spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES))
