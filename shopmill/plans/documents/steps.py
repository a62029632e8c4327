"""Individual steps of the document jobs, run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import iso_timestamp
from shopmill.plans.documents import export, fields, load, normalise
from shopmill.plans.documents.queries import read_dump
from shopmill.plans.warehouse.fact import cart_items
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def normalised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised form of each document in the dump."""
    return _read_normalised_dump(spark, data_dir).select("line_id", "document").dropna()


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `_id` as a plain string, or null if it is missing."""
    return normalise.summarise_documents(_read_normalised_dump(spark, data_dir)).select(
        "line_id", "doc_id"
    )


def document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source lines and exportable documents in each dump file."""
    per_file = _read_normalised_dump(spark, data_dir).groupBy("file_name")
    return per_file.agg(
        F.count("*").alias("source_lines"), F.count("document").alias("exported")
    )


def exported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump as size-limited JSONL files and read them back."""
    location = f"{create_scratch_dir(spark)}/export"
    export.export_documents(_read_normalised_dump(spark, data_dir), location)
    return export.read_export(spark, location)


def field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that contain each top-level field."""
    return fields.count_field_usage(read_dump(spark, data_dir)).dropna()


def dumped_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cart item amount in the dump as an integer, from a number or a string."""
    items = cart_items(load.with_event_columns(_read_normalised_dump(spark, data_dir)))
    return items.select("line_id", "product_key", "amount")


def exported_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each typed event's timestamp as the ISO 8601 string used in exports."""
    time_text = iso_timestamp(F.col("time_stamp")).alias("time_text")
    return read_table(spark, data_dir, "shop_events").select("_id", time_text)


def _read_normalised_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise.with_normalised_document(read_dump(spark, data_dir))
