"""Streaming file I/O on shared storage from Spark tasks, using Arrow filesystems."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ratewake.sources.folders import ManagedFolder

_LOCATION = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_directory(spark: SparkSession, parent: str, name: str) -> str:
    """Create ``<parent>/<name>``, which must not already exist, and return its full URI."""
    return ManagedFolder(spark, parent, name).address()


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each file matching a glob, partitioned by file size."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.option("pathGlobFilter", pattern).load(directory).select("path")


def open_file(address: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``address`` on success.

    A task that fails midway leaves no partial output visible to readers, and its retry
    rewrites the same file.
    """
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, authority, path = _LOCATION.fullmatch(address).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )
