"""Paths on any file system accessible to the Spark session (HDFS, an object store or local disk)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Spark ignores names that start with a dot or an underscore.
_VISIBLE_FILES_GLOB = "[!._]*"


@dataclass(frozen=True)
class Folder:
    """A Hadoop path with the directory and small-file operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the session's default file system."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._location)
        return self

    def names(self, pattern: str = _VISIBLE_FILES_GLOB) -> list[str]:
        """Return the sorted names of the entries that match the glob ``pattern``."""
        return [entry.getPath().getName() for entry in self._entries(pattern)]

    def last_name(self, pattern: str = _VISIBLE_FILES_GLOB) -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        entries = self._entries(pattern)
        return entries[-1].getPath().getName() if entries else None

    def _entries(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._location) or []

    def move_to(self, target: Folder) -> None:
        """Move to ``target`` with a single rename. An existing target is never overwritten."""
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. An existing file is never overwritten."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
