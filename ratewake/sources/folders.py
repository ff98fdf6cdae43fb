"""Folder utilities for any file system that Spark can write to."""

import re

from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_][A-Za-z0-9_.-]*")


def child_path(folder: str, name: str) -> str:
    """Validate ``name`` and return its path as a direct child of ``folder``.

    All writers use this to prevent path traversal: an overwrite can never target the caller's
    folder itself or anything outside it.
    """
    if not folder:
        raise ValueError("a folder is required")
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table or file name")
    return f"{str(folder).rstrip('/')}/{name}"


class Folder:
    """Wrapper around the Hadoop FileSystem API for a folder's listing, size and marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subfolder ``name``, whether or not it exists."""
        return Folder(self._spark, child_path(self.path, name))

    def address(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at ``relative_path``."""
        return self._system.exists(self._location.suffix(f"/{relative_path}"))

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so it appears atomically on any file system."""
        self._system.createNewFile(self._location.suffix(f"/{name}"))

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self._system.getContentSummary(self._location).getLength()


class ManagedFolder(Folder):
    """A folder created and owned by this object. Only managed folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        super().__init__(spark, child_path(parent, name))
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Schedule the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)
