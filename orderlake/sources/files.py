"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Manages small text files and directories on the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named temporary directory under ``parent``."""
        return TemporaryFolder(
            self._system, self._path(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        )

    def _glob(self, pattern: str):
        """Return the matching ``FileStatus`` array, which Hadoop sorts by path."""
        return self._system.globStatus(self._path(pattern)) or []


class TemporaryFolder:
    """Creates a directory that is deleted on ``remove`` or when the application exits."""

    def __init__(self, system, path):
        self._system = system
        self._path = system.makeQualified(path)
        self.path: str = self._path.toString()
        system.mkdirs(self._path)
        system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
