"""Folder operations on any file system configured for Spark (HDFS, object store, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A location for tables and their small metadata files. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> Folder:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        file_system, path = temp_folder._resolve()
        file_system.deleteOnExit(path)
        return temp_folder

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        if not file_system.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary file and renaming it."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM; PySpark has no wrapper."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
