"""Write JSONL exports directly to any filesystem that Spark can access."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.rewriting import normalise_document
from shopmill.operators.columns import with_placeholder_rows
from shopmill.plans.catalog.records import read_records
from shopmill.sources.files import (
    RECORDS_PER_FILE,
    observe_metrics,
    read_csv,
    read_lines_without_ids,
    read_whole_files,
    write_jsonl,
    write_lines,
)
from shopmill.sources.filesystem import exists
from shopmill.sources.tables import create_empty_table, read_collection

log = logging.getLogger(__name__)

EXPORTED = "exported"
REJECTED = "rejected"

# Collections that do not need normalisation.
PLAIN_COLLECTIONS = ("raw_products", "ip_locations")


@dataclass(frozen=True)
class ExportReport:
    """Counts of source lines read and valid documents exported."""

    source_lines: int
    exported: int


@dataclass(frozen=True)
class Documents:
    """A schemaless collection: one string column, in which only JSON objects are valid."""

    texts: DataFrame


Collection = DataFrame | Documents


@dataclass(frozen=True)
class CollectionsReport:
    """Exported collections, read back from the output, and the error for each failed export."""

    exported: dict[str, DataFrame]
    failed: dict[str, str]


def export_documents(
    normalised: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> ExportReport:
    """Overwrite the export at `path` in one pass without a shuffle.

    Valid documents go to `outcome=exported`. Invalid lines go to `outcome=rejected`, each wrapped
    in a JSON object with its line id and source file name.
    """
    is_document = F.isnotnull("document")
    rejected_record = F.to_json(F.struct("line_id", "file_name", "line_text"))
    lines, metrics = observe_metrics(
        normalised, source_lines=F.count("*"), exported=F.count("document")
    )
    routed = lines.select(
        F.coalesce("document", rejected_record).alias("line"),
        F.when(is_document, EXPORTED).otherwise(REJECTED).alias("outcome"),
    )
    write_lines(routed, path, records_per_file, partition_by=["outcome"])
    log.info("Exported %(exported)d documents from %(source_lines)d lines", metrics.get)
    return ExportReport(**metrics.get)


def read_export(spark: SparkSession, path: str, outcome: str = EXPORTED) -> DataFrame:
    """Read an export's documents, or its rejected records, into a `document` column."""
    partition_path = f"{path}/outcome={outcome}"
    if exists(spark, path) and not exists(spark, partition_path):
        return create_empty_table(spark, "document string")
    return spark.read.text(partition_path).toDF("document")


def read_source(spark: SparkSession, path: str, source_format: str) -> Collection:
    """Read a collection with all of its fields, without a declared schema.

    `source_format` is `jsonl` for one document per line, `json_files` for a directory of record
    files, or any Spark data source format. CSV input must have a header.
    """
    if source_format == "jsonl":
        return Documents(read_lines_without_ids(spark, path).select("line_text"))
    if source_format == "json_files":
        return Documents(read_records(read_whole_files(spark, path)).select("record"))
    if source_format == "csv":
        return read_csv(spark, path, schema=None)
    return spark.read.load(path, source_format, mergeSchema=True)


def export_collections(
    spark: SparkSession,
    names: Sequence[str],
    reader: Callable[[str], Collection],
    base_path: str,
) -> CollectionsReport:
    """Export each collection as JSONL to `<base_path>/<name>`, continuing if one fails.

    Data is exported unchanged, except that the `$oid` wrapper of a document's `_id` is removed.
    """
    if not exists(spark, base_path):
        raise FileNotFoundError(f"The base location does not exist: {base_path}")
    report = CollectionsReport({}, {})
    for name in names:
        try:
            report.exported[name] = _export_collection(
                reader(name), f"{base_path}/{name}"
            )
        except (PySparkException, Py4JJavaError, LookupError) as error:
            log.error("Could not export %s: %s", name, error)
            report.failed[name] = str(error)
    return report


def profile_collections(collections: dict[str, DataFrame]) -> DataFrame:
    """Compute statistics per collection and field for checking that an export is complete."""
    return reduce(
        DataFrame.union, (_compute_field_stats(*entry) for entry in collections.items())
    )


def compact_lines(
    lines: DataFrame,
    path: str,
    prefix: str,
    suffix: str = ".jsonl",
    files: int | None = None,
) -> DataFrame:
    """Compact the files matching `prefix` and `suffix` without parsing, and return the result.

    Spark packs small files into splits of `spark.sql.files.maxPartitionBytes`, each of which
    becomes one output file; set `files` to coalesce further. Source files are not modified.
    """
    file_name = F.col("file_name")
    matching_lines = lines.filter(
        file_name.startswith(prefix) & file_name.endswith(suffix)
    )
    matching_lines = matching_lines.select("line_text").dropna()
    write_lines(
        matching_lines.coalesce(files) if files else matching_lines,
        path,
        records_per_file=0,
    )
    return lines.sparkSession.read.text(path).toDF("line_text")


def _export_collection(collection: Collection, path: str) -> DataFrame:
    if isinstance(collection, DataFrame):
        write_jsonl(collection, path)
        return read_collection(collection.sparkSession, path, collection.schema, "json")
    texts = collection.texts.toDF("text")
    write_lines(
        texts.select(normalise_document("text", unwrap_dates=False)).dropna(), path
    )
    return texts.sparkSession.read.text(path).toDF("document")


def _compute_field_stats(collection_name: str, df: DataFrame) -> DataFrame:
    stringified = df.select(*(df[field].cast("string") for field in df.columns))
    value_counts = (
        stringified.unpivot([], df.columns, "field", "value")
        .groupBy("field", "value")
        .count()
    )
    value_counts = with_placeholder_rows(value_counts, "field", df.columns)
    value, count = F.col("value"), F.col("count")
    return value_counts.groupBy(
        F.lit(collection_name).alias("collection_name"), "field"
    ).agg(
        sum_or_zero(count).alias("documents"),
        sum_or_zero(F.when(value.isNull(), count)).alias("null_values"),
        sum_or_zero(F.when(value == "", count)).alias("empty_values"),
        F.count(value).alias("distinct_values"),
        sum_or_zero(F.length(value) * count).alias("total_length"),
    )
