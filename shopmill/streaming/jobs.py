"""Entry points that start each stream on a directory of raw tables that receive new files."""

from pyspark.sql import SparkSession

from shopmill.plans.crawl.frontier import Frontier
from shopmill.sources.tables import read_table, stream_table
from shopmill.streaming import behaviour, crawl, warehouse
from shopmill.streaming.outputs import StreamingTable, Output


def raw_events(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Ingest documents into the typed raw event table, quarantining invalid lines."""
    return warehouse.ingest_events(
        stream_table(spark, data_dir, "event_documents"), output
    )


def sales_fact(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Maintain the sales fact table."""
    lookups = (
        read_table(spark, data_dir, name) for name in ("ip_locations", "exchange_rates")
    )
    return warehouse.maintain_fact(
        stream_table(spark, data_dir, "shop_events"), *lookups, output
    )


def users(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Maintain the user dimension."""
    return warehouse.maintain_users(
        stream_table(spark, data_dir, "shop_events"), output
    )


def crawl_queue(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Queue (host, product) pairs for products that are not yet in the crawl frontier."""
    events = stream_table(spark, data_dir, "shop_events")
    return crawl.queue_new_products(
        events, Frontier.from_tables(spark, data_dir), output
    )


def ledger_state(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Maintain the current crawl status of each (host, product) pair."""
    return crawl.maintain_ledger(stream_table(spark, data_dir, "crawl_ledger"), output)


def page_records(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Maintain the page record of each resolved (host, product) pair."""
    return crawl.maintain_page_records(
        stream_table(spark, data_dir, "page_responses"), output
    )


def hourly_traffic(
    spark: SparkSession, data_dir: str, output: Output
) -> StreamingTable:
    """Count events and visitors per hour and event type."""
    return behaviour.count_hourly_traffic(
        stream_table(spark, data_dir, "shop_events"), output
    )


def sessions(spark: SparkSession, data_dir: str, output: Output) -> StreamingTable:
    """Maintain visitor sessions."""
    return behaviour.maintain_sessions(
        stream_table(spark, data_dir, "shop_events"), output
    )


def cart_conversions(
    spark: SparkSession, data_dir: str, output: Output
) -> StreamingTable:
    """Match cart additions with the purchases that follow within an hour."""
    return behaviour.match_conversions(
        stream_table(spark, data_dir, "shop_events"), output
    )
