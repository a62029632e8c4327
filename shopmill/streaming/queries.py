"""Run each stream over the available raw data in scratch storage and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.json_text import text_fields
from shopmill.plans.crawl import PAIR_KEYS
from shopmill.sources.scratch import create_scratch_dir
from shopmill.streaming import jobs
from shopmill.streaming.outputs import StreamingTable, Output


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise incoming documents into the typed raw table and return each line's outcome."""
    return _run_available_now(jobs.raw_events, spark, data_dir).select(
        "line_id",
        "outcome",
        F.col("_id").alias("doc_id"),
        "collection",
        "time_stamp",
        F.array_size("cart_products").cast("long").alias("cart_items"),
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the sales fact table as checkout events arrive."""
    return _run_available_now(jobs.sales_fact, spark, data_dir)


def stream_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the user dimension, deleting users once they have multiple email addresses."""
    return _run_available_now(jobs.users, spark, data_dir)


def stream_product_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add products to the crawl queue when they are first seen."""
    return _run_available_now(jobs.crawl_queue, spark, data_dir)


def stream_ledger_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each (host, product) pair's crawl status from the stream of ledger entries."""
    return _run_available_now(jobs.ledger_state, spark, data_dir)


def stream_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page records as responses arrive."""
    records = _run_available_now(jobs.page_records, spark, data_dir)
    fields = F.inline(F.array(text_fields("file_text", ["name", "price"])))
    return records.select(*PAIR_KEYS, "response_id", "outcome", fields)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of events and visitors per event type."""
    return _run_available_now(jobs.hourly_traffic, spark, data_dir)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain visitor sessions, merging those that late events connect."""
    return _run_available_now(jobs.sessions, spark, data_dir)


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cart additions with purchases of the same product within an hour."""
    return _run_available_now(jobs.cart_conversions, spark, data_dir)


def _run_available_now(
    start_job: Callable[[SparkSession, str, Output], StreamingTable],
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    return start_job(spark, data_dir, Output(create_scratch_dir(spark))).result()
