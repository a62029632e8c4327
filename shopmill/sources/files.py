"""Read and write CSV, JSONL and JSON. Exports are directories of part files written in parallel."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from shopmill.functions.dates import iso_timestamp
from shopmill.session import get_shuffle_partitions
from shopmill.sources.filesystem import to_arrow_uri

RECORDS_PER_FILE = 1_000_000

_FILES_PER_BATCH = 1_000

# Override Spark's defaults to get standard CSV: doubled quotes and untrimmed whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    header: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV files recursively, failing on a header mismatch or a malformed row."""
    return spark.read.csv(
        location,
        schema,
        header=header,
        enforceSchema=not check_header,
        multiLine=True,
        mode="FAILFAST",
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
    )


def read_key_list(
    spark: SparkSession, location: str, key: str, header: bool = True
) -> DataFrame:
    """Read a single-column CSV of keys as strings, so `007` stays distinct from `7`."""
    return read_csv(spark, location, f"{key} string", header).fillna("")


def write_csv(
    rows: DataFrame,
    location: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write rows as UTF-8 CSV with a header, overwriting or appending according to `mode`."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.csv(location, mode, header=True, **_CSV_OPTIONS)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files, such as a JSONL dump, as `(line_id, file_name, line_text)`.

    Line ids are unique, and stable across runs as long as the files and settings are unchanged.
    """
    return read_lines_without_ids(spark, location).select(
        F.monotonically_increasing_id().alias("line_id"), "*"
    )


def read_lines_without_ids(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as `(file_name, line_text)`. Filtering on `file_name` prunes files."""
    return spark.read.text(location).select(
        _get_file_name(), F.col("value").alias("line_text")
    )


def read_whole_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each file in a directory as `(file_name, file_text)`.

    `file_text` is null if the file is unreadable or not valid UTF-8. Tasks list and read the files
    through Arrow's file systems, because Spark's own readers skip empty files and names that start
    with `_` or `.`, and fail on names that contain a colon.
    """
    directory_uri = to_arrow_uri(spark, location)

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(directory_uri)
        entries = file_system.get_file_info(fs.FileSelector(path))
        names = pa.array(
            (entry.base_name for entry in entries if entry.is_file), pa.string()
        )
        yield from pa.table({"file_name": names}).to_batches(_FILES_PER_BATCH)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(directory_uri)

        def read_text(name: str) -> str | None:
            try:
                with file_system.open_input_stream(f"{path}/{name}", None) as stream:
                    return stream.read().decode()
            except (OSError, UnicodeDecodeError):
                return None

        for batch in batches:
            for chunk in pa.table(batch).to_batches(_FILES_PER_BATCH):
                texts = pa.array(
                    map(read_text, chunk["file_name"].to_pylist()), pa.string()
                )
                yield chunk.append_column("file_text", texts)

    file_names_df = spark.range(0, 1, 1, 1).mapInArrow(
        list_file_names, "file_name string"
    )
    repartitioned_df = file_names_df.repartition(
        get_shuffle_partitions(spark), "file_name"
    )
    return repartitioned_df.mapInArrow(read_files, "file_name string, file_text string")


def write_lines(
    lines: DataFrame,
    location: str,
    records_per_file: int = RECORDS_PER_FILE,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite `location` with one string column as lines. `records_per_file=0` means no limit."""
    writer = lines.write.mode("overwrite").option("maxRecordsPerFile", records_per_file)
    writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static").text(
        location
    )


def write_jsonl(
    rows: DataFrame, location: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write typed rows as JSONL, keeping null fields and formatting timestamps as ISO 8601."""
    timestamp_columns = [
        field.name for field in rows.schema if field.dataType == TimestampNTZType()
    ]
    formatted_df = rows.withColumns(
        {name: iso_timestamp(rows[name]) for name in timestamp_columns}
    )
    writer = formatted_df.write.option("maxRecordsPerFile", records_per_file)
    writer.json(location, "overwrite", ignoreNullFields=False)


def write_table(
    rows: DataFrame,
    location: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write rows as a Parquet table and return a DataFrame that reads it back."""
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(location, mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the write, avoiding a second pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def _get_file_name() -> Column:
    # Spark URI-encodes file names but leaves `+` as is, so escape it or it decodes to a space.
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")
