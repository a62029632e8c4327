"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

import re
import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shopmill.session import session_settings
from shopmill.sources.files import write_table
from shopmill.sources.filesystem import TemporaryDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace:
    """Manages a job's intermediate tables. As a context manager, it deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[TemporaryDirectory] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._release(keep=0)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise `df` as an intermediate table and clean up its shuffle files."""
        temp_dir = TemporaryDirectory(self._spark, _get_shared_dir(self._spark))
        self._folders.append(temp_dir)
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONFIG):
            return write_table(df, f"{temp_dir.location}/rows")

    def supersede(self, df: DataFrame) -> DataFrame:
        """Materialise `df`, then delete all earlier tables in this workspace."""
        stored_df = self.store(df)
        self._release(keep=1)
        return stored_df

    def _release(self, keep: int) -> None:
        while len(self._folders) > keep:
            self._folders.pop(0).remove()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a table gives the planner accurate size statistics. A checkpoint keeps the
    size estimate, which every join multiplies until query planning alone stalls an iterative job.
    """
    return write_table(df, f"{create_scratch_dir(df.sparkSession)}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint of `df`, preserving its partitioning and ordering."""
    _get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return TemporaryDirectory(spark, _get_shared_dir(spark)).location


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shopmill-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")
