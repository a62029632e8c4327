"""Binary file I/O for Spark tasks on shared storage: a local path, HDFS, S3 or GCS."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.sources.filesystem import exists, make_directory, to_arrow_uri

_BUFFER_BYTES = 1024**2


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a folder that must not exist yet, and return its URI for use in tasks."""
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already.")
    make_directory(spark, location)
    return to_arrow_uri(spark, location)


def list_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Return the `file` name, `uri` and `size` of matching files without reading their contents."""
    files = spark.read.load(location, "binaryFile", pathGlobFilter=pattern)
    return files.select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("length").alias("size"),
    )


@contextmanager
def part_file(folder_uri: str, suffix: str) -> Iterator[BinaryIO]:
    """Open the current partition's output file for writing, and commit it on success.

    Each task attempt writes to its own hidden temporary file and renames it to the same final
    name, so failed or repeated attempts never produce partial or duplicate part files.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    name = f"part-{TaskContext.get().partitionId():08}{suffix}"
    temp_path = posixpath.join(folder, f"_{uuid.uuid4().hex}.unfinished")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, posixpath.join(folder, name))


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    # Spark leaves the non-ASCII characters of a URI unescaped.
    file_system, path = fs.FileSystem.from_uri(quote(uri, safe="/:@%"))
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)
