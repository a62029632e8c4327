"""Document jobs that read a directory of raw tables and write to scratch space."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.plans.catalog.queries import read_files
from shopmill.plans.catalog.records import read_records
from shopmill.plans.documents import (
    archive,
    daily_sales,
    export,
    fields,
    load,
    normalise,
)
from shopmill.sources.scratch import materialise, create_scratch_dir
from shopmill.sources.tables import read_for_parsing, read_table

DUMP_PREFIX = "summary"


def read_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the event dump for parsing."""
    return read_for_parsing(spark, data_dir, "event_documents")


def export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and export all event documents, and return a summary of each."""
    lines = normalise.with_normalised_document(read_dump(spark, data_dir))
    normalised = materialise(normalise.nullify_parsed_line_text(lines))
    export.export_documents(normalised, f"{create_scratch_dir(spark)}/export")
    return normalise.summarise_documents(normalised)


def export_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product and IP location tables unchanged, and profile the exported data."""
    read_collection = partial(read_table, spark, data_dir)
    report = export.export_collections(
        spark, export.PLAIN_COLLECTIONS, read_collection, create_scratch_dir(spark)
    )
    if not report.exported:
        raise RuntimeError(f"No collection could be exported: {report.failed}")
    return export.profile_collections(report.exported)


def export_schemaless_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump, page records and IP locations in full, and return per-line metrics."""
    records = read_records(read_files(spark, data_dir))
    sources = {
        "events": export.Documents(read_dump(spark, data_dir).select("line_text")),
        "page_records": export.Documents(records.select("record")),
        "ip_locations": export.read_source(
            spark, f"{data_dir}/ip_locations.parquet", "parquet"
        ),
    }
    output_dir = create_scratch_dir(spark)
    report = export.export_collections(spark, list(sources), sources.get, output_dir)
    if report.failed:
        raise RuntimeError(f"Not every collection could be exported: {report.failed}")
    exports = (
        spark.read.text(f"{output_dir}/{name}").select(F.lit(name), "value")
        for name in sources
    )
    combined = reduce(DataFrame.union, exports).toDF("collection_name", "document")
    return normalise.with_document_metrics(combined)


def archive_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated events by day and type, and report the stored and dropped counts."""
    events = read_table(spark, data_dir, "shop_events")
    event_archive = archive.EventArchive(spark, f"{create_scratch_dir(spark)}/events")
    received = event_archive.replace(events)
    return archive.reconcile_archive(received, event_archive.read())


def compact_jsonl(
    spark: SparkSession, data_dir: str, prefix: str = DUMP_PREFIX
) -> DataFrame:
    """Compact the dump's JSONL files matching `prefix`, and count each line's occurrences."""
    lines = read_table(spark, data_dir, "event_documents")
    merged = export.compact_lines(lines, f"{create_scratch_dir(spark)}/merged", prefix)
    return merged.groupBy("line_text").agg(F.count("*").alias("copies"))


def discover_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every top-level field that occurs in the dump."""
    location = f"{create_scratch_dir(spark)}/fields"
    return fields.save_field_list(read_dump(spark, data_dir), location).fields


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every nested field of the dump by JSON type."""
    return fields.profile_fields(read_dump(spark, data_dir))


def blanks_to_empty_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with empty arrays in every document."""
    return normalise.blanks_to_empty_arrays(read_dump(spark, data_dir))


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed raw event table, and return each event's IDs and array sizes."""
    table = load.load_raw_events(
        read_dump(spark, data_dir), f"{create_scratch_dir(spark)}/events"
    )
    amounts = F.array_compact("cart_products.amount")
    quantity = F.aggregate(amounts, F.lit(0).cast("long"), F.try_add)
    return table.events.select(
        "line_id",
        F.col("_id").alias("doc_id"),
        "collection",
        "time_stamp",
        "ip",
        "user_id_db",
        "order_id",
        "product_id",
        F.array_size("cart_products").cast("long").alias("cart_items"),
        F.when(F.array_size(amounts) > 0, quantity).alias("cart_quantity"),
        F.array_size("option").cast("long").alias("option_items"),
    )


def documents_to_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and load the dump, build the fact table and aggregate daily revenue."""
    return daily_sales.dump_to_daily_sales(
        read_dump(spark, data_dir),
        read_table(spark, data_dir, "ip_locations"),
        read_table(spark, data_dir, "exchange_rates"),
        create_scratch_dir(spark),
    )
