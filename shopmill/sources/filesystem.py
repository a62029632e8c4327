"""File system utilities for local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return True for a directory and False for a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files at or below a location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert a location to an Arrow file system URI for use inside tasks."""
    return re.sub(r"^s3[an]:", "s3:", quote(qualify_path(spark, location), safe="/:@"))


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def list_matching_names(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """List the names in a directory that match a glob pattern."""
    file_system, glob = _get_filesystem_and_path(
        spark, f"{escape_glob(location)}/{pattern}"
    )
    return [status.getPath().getName() for status in file_system.globStatus(glob) or []]


def discover_partition_columns(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a table's partition columns from its Hive-style directory names."""
    while partition_dirs := list_matching_names(spark, location, "*=*"):
        yield partition_dirs[0].partition("=")[0]
        location = f"{location}/{partition_dirs[0]}"


def list_committed_directories(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the names of subdirectories that have a `_SUCCESS` marker, in descending order."""
    file_system, marker_glob = _get_filesystem_and_path(
        spark, f"{escape_glob(location)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(marker_glob) or []
    for index in reversed(range(len(markers))):
        yield markers[index].getPath().getParent().getName()


class TemporaryDirectory:
    """A unique subdirectory of `parent`, deleted on application exit. The parent is left intact."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/shopmill-{uuid.uuid4().hex}"
        self._file_system, self._path = _get_filesystem_and_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now rather than on application exit."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so the text is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
