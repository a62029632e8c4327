"""A merge-on-read Parquet table with one current row per key.

Each write appends a versioned directory that holds either a delta or a full snapshot, and readers
take the latest row per key. A directory is visible only once Spark has committed it, and is
immutable from then on. As a result, interrupted writes are invisible, a write can read the table it
updates, and the cost of an upsert is proportional to the delta. Concurrent writers are unsupported.

As directories accumulate, size-tiered compaction merges the latest with older ones of comparable
size. Each row is thus rewritten a logarithmic number of times, and small deltas never rewrite the
bulk of the table. Superseded directories are no longer read; the storage layer must expire them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.operators.keyed import last_per_key
from shopmill.sources.filesystem import (
    list_committed_directories,
    make_directory,
    list_matching_names,
    get_size_in_bytes,
)
from shopmill.sources.tables import create_empty_table

TOMBSTONE_COLUMN = "_deleted"

# Directory name suffixes. Within a version, each sorts after the previous ones and supersedes them.
_CHANGES = "changes"
_CHANGES_SINCE = "since-"
_SNAPSHOT = "snapshot"
_WRITER_PREFIX = "_writer-"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table stored at `location`. A read scans at most `max_folders` directories."""

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    max_folders: int = 16

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows, or those before version `before`. An unwritten table is empty.

        `prefilter` can drop the rows of unneeded keys before the shuffle.
        """
        directories = self._live_folders(before)
        if not directories:
            return create_empty_table(self.spark, self.schema)
        df = self._latest_rows(directories, prefilter)
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(
            *StructType.fromDDL(self.schema).names
        )

    def is_written(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._live_folders())

    def claim(self, writer_id: str) -> None:
        """Reserve the table for one stream, as another's batch ids would look like replays."""
        other_writers = set(
            list_matching_names(self.spark, self.location, f"{_WRITER_PREFIX}*")
        ) - {_WRITER_PREFIX + writer_id}
        if other_writers:
            raise RuntimeError(
                f"{self.location} was written by a stream with another checkpoint."
                " Restore that checkpoint, or start again at a new location."
            )
        make_directory(self.spark, f"{self.location}/{_WRITER_PREFIX}{writer_id}")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, at most one per key. A row with `_deleted` true deletes its key.

        Streams pass their batch id as `version`, which makes replays idempotent.
        """
        directories = self._live_folders()
        next_version = _parse_version(directories[0]) + 1 if directories else 0
        version = next_version if version is None else version
        if version < next_version - 1:
            raise RuntimeError(
                f"Batch {version} is older than the table at {self.location}."
            )
        if version < next_version:
            # Stateful operators commit their state only when their output is consumed.
            changes.write.format("noop").mode("overwrite").save()
            return
        self._write(changes, version, _CHANGES)
        if len(directories) >= self.max_folders:
            self._merge_latest(version)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a snapshot of `df`, which must have at most one row per key."""
        directories = self._live_folders()
        self._write(
            df, _parse_version(directories[0]) + 1 if directories else 0, _SNAPSHOT
        )

    def clear(self) -> None:
        """Truncate the table by writing an empty snapshot."""
        self.replace(create_empty_table(self.spark, self.schema))

    def _merge_latest(self, version: int) -> None:
        directories = self._live_folders()
        sizes = [
            get_size_in_bytes(self.spark, f"{self.location}/{name}")
            for name in directories
        ]
        merge_count = 2
        while merge_count < len(directories) and sizes[merge_count] <= 2 * sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        delta_suffix = (
            f"{_CHANGES_SINCE}{_parse_start_version(directories[merge_count - 1])}"
        )
        suffix = _SNAPSHOT if merge_count == len(directories) else delta_suffix
        self._write(self._latest_rows(directories[:merge_count]), version, suffix)

    def _latest_rows(
        self,
        directories: list[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key across the given directories, including tombstones."""
        *delta_dfs, base_df = map(self._read_folder, directories)
        if not delta_dfs:
            return prefilter(base_df)
        changes = prefilter(reduce(DataFrame.unionByName, delta_dfs))
        changes = last_per_key(changes, self.keys, ["_version"])
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*self.keys)
        changed_keys = changes.select(join_key.alias("_changed"))
        # The base (oldest) directory is the largest, and is not shuffled when the delta is small.
        unchanged_df = prefilter(base_df).join(
            changed_keys, join_key == F.col("_changed"), "left_anti"
        )
        return unchanged_df.unionByName(changes)

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the committed directories that have not been superseded, newest first."""
        active_dirs = []
        for directory in list_committed_directories(self.spark, self.location):
            if before is None or _parse_version(directory) < before:
                active_dirs.append(directory)
                before = _parse_start_version(directory)
                if not before:
                    break
        return active_dirs

    def _read_folder(self, directory: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, {TOMBSTONE_COLUMN} boolean")
        df = reader.parquet(f"{self.location}/{directory}")
        return df.withColumn("_version", F.lit(_parse_version(directory)))

    def _write(self, df: DataFrame, version: int, suffix: str) -> None:
        writer = self._stored_form(df).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.location}/{version:012d}-{suffix}", "overwrite")

    def _stored_form(self, df: DataFrame) -> DataFrame:
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        storage_schema = StructType.fromDDL(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        )
        return df.withColumn(TOMBSTONE_COLUMN, is_deleted).to(storage_schema)


def _parse_version(directory: str) -> int:
    return int(directory.partition("-")[0])


def _parse_start_version(directory: str) -> int:
    _, marker, start = directory.partition(_CHANGES_SINCE)
    return (
        0
        if directory.endswith(_SNAPSHOT)
        else int(start) if marker else _parse_version(directory)
    )
