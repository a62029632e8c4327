"""Batch and streaming readers for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.sources.filesystem import is_directory, get_size_in_bytes
from shopmill.sources.schemas import RAW_SCHEMAS

# Limits the size of each micro-batch, even while a stream catches up on a large backlog.
MAX_BYTES_PER_BATCH = 64 * 1024**3

_MIN_BYTES_PER_TASK = 128 * 1024
_BYTES_PER_CORE = 8 * 1024**2


def read_collection(
    spark: SparkSession,
    location: str,
    schema: str,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read any Spark data source with an explicit schema."""
    return spark.read.load(location, source_format, schema, **options)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return read_collection(spark, f"{data_dir}/{name}.parquet", RAW_SCHEMAS[name])


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table whose rows are far more expensive to process than to shuffle.

    Small tables are repartitioned, because a few well-compressed files would leave most cores idle.
    A table that is large enough to provide an input split for every core is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size = get_size_in_bytes(spark, f"{data_dir}/{name}.parquet")
    num_tasks = min(num_cores, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < num_cores * _BYTES_PER_CORE
        else df
    )


def stream_files(
    spark: SparkSession, location: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving at a location, using the schema of raw table `name`."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(location)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(location)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table `<data_dir>/<name>.parquet` as a stream."""
    location = f"{data_dir}/{name}.parquet"
    if not is_directory(spark, location):
        # The streaming file source accepts a single file only if its path is a glob pattern.
        location = f"{data_dir}/{{{name}}}.parquet"
    return stream_files(spark, location, name)


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
