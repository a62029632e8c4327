"""Individual steps of the crawl, run against a directory of raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import epoch_micros, utc_literal
from shopmill.functions.json_text import field_names
from shopmill.functions.urls import product_url, record_name
from shopmill.plans.crawl import PAIR_KEYS, extraction, records, run
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.queries import read_pages, read_statuses
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def frontier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (host, product id) pair in the frontier with its URL."""
    return Frontier.from_tables(spark, data_dir).pairs()


def pending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frontier pairs that have not yet succeeded."""
    frontier = Frontier.from_tables(spark, data_dir)
    return frontier.pending(read_statuses(spark, data_dir)).select(*PAIR_KEYS)


def requested_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the request URL and record file name for each stored response."""
    return read_table(spark, data_dir, "page_responses").select(
        "response_id",
        product_url(*PAIR_KEYS).alias("url"),
        record_name(*PAIR_KEYS).alias("record_name"),
    )


def compute_payload_coverage(
    spark: SparkSession, data_dir: str, extracted_at: datetime | None = None
) -> DataFrame:
    """Return each payload's extraction time (epoch seconds) and extracted and total field counts."""
    epoch_seconds = (
        epoch_micros(utc_literal(extracted_at or datetime.now(UTC))) / 1_000_000
    )
    fields = extraction.extract_product_fields(read_pages(spark, data_dir))
    count_columns = ("fields_extracted", "total_fields_available")
    return fields.select(
        "response_id", epoch_seconds.alias("extraction_timestamp"), *count_columns
    )


def classified_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every attempted pair, regardless of the frontier and the ledger."""
    return run.describe_pairs(
        records.compute_page_outcomes(read_pages(spark, data_dir))
    )


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a record for every pair with a terminal response, and list the stored records."""
    records_table = records.open_records(spark, create_scratch_dir(spark))
    outcomes = records.compute_page_outcomes(read_pages(spark, data_dir))
    records_table.upsert(records.page_records(outcomes, F.col("fetched_at")))
    field_count = F.size(field_names("file_text")).cast("long").alias("field_count")
    return records_table.read().select(*PAIR_KEYS, "file_name", "outcome", field_count)
