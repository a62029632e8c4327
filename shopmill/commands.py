"""CLI commands for the Spark jobs. Each reads from input paths and writes to an output path."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import SparkSession

from shopmill.functions.urls import DEFAULT_BRAND
from shopmill.plans.audits import queries as audits
from shopmill.plans.behaviour import queries as behaviour
from shopmill.plans.catalog import export as catalog_export
from shopmill.plans.catalog import products, records
from shopmill.plans.catalog import queries as catalog
from shopmill.plans.crawl import ledger
from shopmill.plans.crawl import queries as crawl
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.run import CrawlStore, run_crawl
from shopmill.plans.customers import queries as customers
from shopmill.plans.discovery import hosts, product_ids
from shopmill.plans.documents import export, fields, load
from shopmill.plans.documents.archive import EventArchive
from shopmill.plans.documents.daily_sales import dump_to_daily_sales
from shopmill.plans.documents.normalise import with_normalised_document
from shopmill.plans.predictions import queries as predictions
from shopmill.plans.refresh.run import refresh_shop
from shopmill.plans.sales import queries as sales
from shopmill.plans.warehouse import build, quality, rates
from shopmill.plans.warehouse.incremental import IncrementalFact
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.plans.warehouse.rules import Rules
from shopmill.sources import files
from shopmill.sources.schemas import RAW_SCHEMAS
from shopmill.sources.tables import read_collection, read_table
from shopmill.streaming import jobs as streams
from shopmill.streaming.outputs import Output

log = logging.getLogger(__name__)

# Help text is shared because a parameter name has the same meaning in every command.
PARAMETER_HELP = {
    "data_dir": "folder of raw tables, each named <table>.parquet",
    "dump": "JSONL file, or folder of them, with event documents",
    "output": "where the result goes",
    "host_list": "CSV list with the header domain",
    "id_list": "CSV list with the header product_id: one shard, or the folder of all",
    "responses": "Parquet table of the responses that the fetcher stored",
    "store": "folder in which the crawl keeps its ledger and page records",
    "older_files": "folder of JSON page records from before the store existed",
    "record_table": "Parquet table of all crawled records",
    "product_table": "Parquet table with one record per product",
    "prefer_payload": "let a status record win only if its product has no other",
    "exact_field_count": "do not count one field too few in a record's _metadata",
    "names": "a raw table's NAME, or NAME=FORMAT:LOCATION with jsonl, json_files or a Spark format",
    "store_failures": "keep the rows that fail a check in the table failing_rows",
    "rate_file": "CSV list of exchange rates",
    "warehouse": "folder that holds the warehouse's tables",
    "schema": "schema of the tables that --schema-for does not name",
    "schema_for": "LAYER=SCHEMA or MODEL=SCHEMA",
    "correct": "corrections to the standard way of counting",
    "load_name": "a load that is merged again under its name counts once",
    "interval": "time between batches, such as '1 minute'; without it the stream stops when done",
}

Correction = Literal[
    "one_rate_per_symbol",
    "keep_unlocated",
    "weighted_total",
    "localized_prices",
    "calendar_days",
]

REPORTS = {
    query.__name__: query
    for query in (
        sales.daily_sales_calendar,
        sales.revenue_by_place_rollup,
        sales.revenue_by_product_cube,
        sales.top_products_by_country,
        sales.approx_order_value_quantiles,
        sales.corrected_sales_lines,
        sales.products_bought_together,
        sales.frequent_product_sets,
        audits.localized_prices,
        audits.cart_item_audit,
        audits.repeated_checkouts,
        audits.revenue_by_correction,
        audits.fact_orphan_keys,
        audits.conflicting_users,
        customers.user_email_history,
        customers.cohort_retention,
        customers.customer_identity_groups,
        customers.customer_value,
        customers.customer_segments,
        behaviour.visitor_sessions,
        behaviour.product_funnel,
        behaviour.abandoned_carts,
        behaviour.recommendation_attribution,
        behaviour.recommendation_click_through,
        behaviour.option_popularity,
        behaviour.product_navigation_rank,
        behaviour.checkout_reach_probability,
        behaviour.burst_ips,
        behaviour.approx_active_visitors,
        behaviour.approx_heavy_hitters,
        behaviour.daily_visitor_sketches,
        catalog.catalog_coverage,
        catalog.catalog_changes,
        catalog.storefront_price_spread,
        catalog.near_duplicate_products,
        crawl.crawl_host_health,
        predictions.product_gender_imputation,
    )
}

STREAMS = {
    start_stream.__name__: start_stream
    for start_stream in (
        streams.raw_events,
        streams.sales_fact,
        streams.users,
        streams.crawl_queue,
        streams.ledger_state,
        streams.page_records,
        streams.hourly_traffic,
        streams.sessions,
        streams.cart_conversions,
    )
}


def discover_hosts(
    spark: SparkSession, data_dir: str, host_list: str, merge: bool = False
) -> None:
    """Write the distinct hosts of product events to CSV, or add only new hosts with --merge."""
    events_df = read_table(spark, data_dir, "shop_events")
    if merge:
        hosts.merge_hosts(hosts.get_distinct_hosts(events_df), host_list)
    else:
        hosts.save_distinct_hosts(events_df, host_list)


def keep_storefronts(
    spark: SparkSession, host_list: str, output: str, brand: str = DEFAULT_BRAND
) -> None:
    """Filter a CSV host list to the brand's storefronts."""
    hosts.save_storefronts(hosts.read_hosts(spark, host_list), output, brand)


def shard_product_ids(
    spark: SparkSession,
    data_dir: str,
    output: str,
    shard_size: int = product_ids.SHARD_SIZE,
) -> None:
    """Write the distinct product ids of product events as numbered CSV shards."""
    ids_df = product_ids.get_distinct_product_ids(
        read_table(spark, data_dir, "shop_events")
    )
    product_ids.save_shards(ids_df, output, shard_size)


def list_pending(
    spark: SparkSession, host_list: str, id_list: str, store: str, output: str
) -> None:
    """Write the pending (host, product id) pairs and their URLs as Parquet."""
    ledger_df = CrawlStore.at(spark, store).ledger.read()
    files.write_table(
        Frontier.from_csv(spark, host_list, id_list).pending(ledger_df), output
    )


def process_responses(
    spark: SparkSession,
    host_list: str,
    id_list: str,
    responses: str,
    store: str,
    exact_field_count: bool = False,
) -> None:
    """Parse a Parquet table of fetched responses into page records and ledger statuses."""
    crawl_run = run_crawl(
        Frontier.from_csv(spark, host_list, id_list),
        read_collection(spark, responses, RAW_SCHEMAS["page_responses"]),
        CrawlStore.at(spark, store),
        exact_field_count=exact_field_count,
    )
    log.info("Crawl progress: %s", crawl_run.summary.first().asDict())


def show_ledger(spark: SparkSession, store: str) -> None:
    """Print the number of (host, product id) pairs in each crawl status."""
    ledger.count_by_status(CrawlStore.at(spark, store).ledger.read()).fillna(
        "total"
    ).show()


def reset_ledger(spark: SparkSession, store: str) -> None:
    """Reset the ledger for a new crawl cycle, keeping the saved page records."""
    ledger.reset_ledger(CrawlStore.at(spark, store).ledger)


def load_records(spark: SparkSession, folder: str, record_table: str) -> None:
    """Append a folder of JSON page records to the table of crawled records."""
    report = records.append_records(files.read_whole_files(spark, folder), record_table)
    if report.files_skipped:
        files.write_csv(
            report.unreadable_files, f"{record_table}/_unreadable", mode="append"
        )


def dedupe_products(
    spark: SparkSession,
    record_table: str,
    product_table: str,
    prefer_payload: bool = False,
) -> bool:
    """Deduplicate crawled records by product id. Fails if no products are written."""
    records_df = spark.read.parquet(record_table)
    return (
        products.write_products(records_df, product_table, prefer_payload).written > 0
    )


def build_catalog(
    spark: SparkSession,
    host_list: str,
    id_list: str,
    responses: str,
    store: str,
    product_table: str,
    older_files: str | None = None,
    prefer_payload: bool = False,
) -> bool:
    """Process fetched responses and rebuild the products table from all page records."""
    report = products.build_catalog(
        Frontier.from_csv(spark, host_list, id_list),
        read_collection(spark, responses, RAW_SCHEMAS["page_responses"]),
        CrawlStore.at(spark, store),
        product_table,
        files.read_whole_files(spark, older_files) if older_files else None,
        prefer_payload=prefer_payload,
    )
    return report.products.written > 0


def export_catalog(spark: SparkSession, product_table: str, output: str) -> None:
    """Export the products table as JSONL and as CSV."""
    catalog_export.export_catalog(spark.read.parquet(product_table), output)


def load_products(spark: SparkSession, product_table: str, output: str) -> None:
    """Write the products table as the typed raw catalog that the warehouse reads."""
    files.write_table(
        products.as_raw_products(spark.read.parquet(product_table)), output
    )


def export_events(
    spark: SparkSession,
    dump: str,
    output: str,
    records_per_file: int = files.RECORDS_PER_FILE,
) -> None:
    """Normalise a JSONL event dump and export it with a limit on records per file."""
    export.export_documents(
        with_normalised_document(files.read_lines(spark, dump)),
        output,
        records_per_file,
    )


def export_collections(
    spark: SparkSession,
    data_dir: str,
    base: str,
    names: Sequence[str] = export.PLAIN_COLLECTIONS,
) -> bool:
    """Export collections with all their fields as JSONL under an existing base path.

    Fails if any collection fails to export.
    """
    sources = {
        name: source for name, _, source in (entry.partition("=") for entry in names)
    }

    def load_collection(name: str) -> export.Collection:
        source = sources[name] or f"parquet:{data_dir}/{name}.parquet"
        source_format, _, path = source.partition(":")
        return export.read_source(spark, path, source_format)

    return not export.export_collections(
        spark, list(sources), load_collection, base
    ).failed


def archive_events(spark: SparkSession, data_dir: str, output: str) -> None:
    """Deduplicate redelivered events and archive the event log by day and event type."""
    EventArchive(spark, output).replace(read_table(spark, data_dir, "shop_events"))


def compact_jsonl(
    spark: SparkSession,
    folder: str,
    prefix: str,
    output: str,
    suffix: str = ".jsonl",
    parts: int = 0,
) -> None:
    """Compact the files in a folder that share a prefix, into at most --parts files if set."""
    export.compact_lines(
        files.read_lines_without_ids(spark, folder), output, prefix, suffix, parts
    )


def discover_fields(
    spark: SparkSession, dump: str, output: str, profile: bool = False
) -> None:
    """List a JSONL dump's top-level fields, or with --profile count all values by path and type."""
    lines_df = files.read_lines(spark, dump)
    if profile:
        files.write_table(fields.profile_fields(lines_df), output)
    else:
        fields.save_field_list(lines_df, output)


def load_events(spark: SparkSession, dump: str, output: str) -> None:
    """Load a JSONL dump into a typed raw event table, quarantining invalid records."""
    load.load_raw_events(files.read_lines(spark, dump), output)


def dump_to_sales(
    spark: SparkSession,
    dump: str,
    data_dir: str,
    output: str,
    correct: Sequence[Correction] = (),
) -> None:
    """Run the pipeline from a JSONL dump to daily sales, using the lookup tables in data_dir."""
    daily_sales_df = dump_to_daily_sales(
        files.read_lines(spark, dump),
        *_read_lookup_tables(spark, data_dir),
        output,
        _build_rules(correct),
    )
    files.write_table(daily_sales_df, f"{output}/daily_sales")


def load_rates(
    spark: SparkSession, rate_file: str, warehouse: str, schema: str = "shop"
) -> None:
    """Overwrite the warehouse's exchange rate table from a CSV file."""
    rates.load_exchange_rates(Warehouse(spark, warehouse, schema), rate_file)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    schema: str = "shop",
    schema_for: Sequence[str] = (),
    correct: Sequence[Correction] = (),
) -> None:
    """Build the star schema and the data marts."""
    target = _build_warehouse(spark, warehouse, schema, schema_for)
    build.build_warehouse(
        build.RawTables.read(spark, data_dir, target), target, _build_rules(correct)
    )


def check_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    schema: str = "shop",
    schema_for: Sequence[str] = (),
    correct: Sequence[Correction] = (),
    store_failures: bool = False,
) -> bool:
    """Run all data quality checks on an existing warehouse. Fails if any check fails."""
    target = _build_warehouse(spark, warehouse, schema, schema_for)
    build.publish_staging(
        build.RawTables.read(spark, data_dir, target), target, _build_rules(correct)
    )
    if store_failures:
        quality.store_failing_rows(target)
    return quality.check_warehouse(target).passed


def refresh(
    spark: SparkSession,
    data_dir: str,
    output: str,
    warehouse: str,
    schema: str = "shop",
    schema_for: Sequence[str] = (),
    correct: Sequence[Correction] = (),
    brand: str = DEFAULT_BRAND,
) -> bool:
    """Run the full pipeline from dump to warehouse. Fails if any data quality check fails."""
    target = _build_warehouse(spark, warehouse, schema, schema_for)
    return refresh_shop(
        data_dir, output, target, _build_rules(correct), brand
    ).checks.passed


def merge_fact(
    spark: SparkSession,
    events: str,
    load_name: str,
    data_dir: str,
    output: str,
    correct: Sequence[Correction] = (),
) -> None:
    """Merge a Parquet batch of events into the fact table, using the lookup tables in data_dir."""
    events_df = read_collection(spark, events, RAW_SCHEMAS["shop_events"])
    fact_table = IncrementalFact(spark, output, _build_rules(correct))
    fact_table.merge(load_name, events_df, *_read_lookup_tables(spark, data_dir))


def report(
    spark: SparkSession, name: Literal[*REPORTS], data_dir: str, output: str
) -> None:
    """Run the named report on the raw tables and write the result as Parquet."""
    files.write_table(REPORTS[name](spark, data_dir), output)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: str, output: str
) -> None:
    """Write ten recommendations per account, trained on events before an ISO cutoff date."""
    recommendations_df = predictions.product_recommendations(
        spark, data_dir, datetime.fromisoformat(cutoff)
    )
    files.write_table(recommendations_df, output)


def score_sessions(
    spark: SparkSession, data_dir: str, cutoff: str, output: str
) -> None:
    """Write the purchase probability of each session on or after an ISO cutoff date."""
    cutoff_time = datetime.fromisoformat(cutoff)
    files.write_table(
        predictions.session_purchase_propensity(spark, data_dir, cutoff_time), output
    )


def forecast_orders(
    spark: SparkSession, data_dir: str, first_day: str, output: str
) -> None:
    """Write a two-week order forecast for each storefront, starting on an ISO date."""
    forecast_df = predictions.daily_order_forecast(
        spark, data_dir, date.fromisoformat(first_day)
    )
    files.write_table(forecast_df, output)


def stream(
    spark: SparkSession,
    name: Literal[*STREAMS],
    data_dir: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Incrementally update a table from new input files, once or at every --interval."""
    STREAMS[name](spark, data_dir, Output(output, interval)).query.awaitTermination()


def _read_lookup_tables(spark: SparkSession, data_dir: str) -> list:
    return [
        read_table(spark, data_dir, name) for name in ("ip_locations", "exchange_rates")
    ]


def _build_rules(corrections: Sequence[str]) -> Rules:
    return Rules(**dict.fromkeys(corrections, True))


def _build_warehouse(
    spark: SparkSession, folder: str, default: str, others: Sequence[str]
) -> Warehouse:
    return Warehouse(
        spark, folder, default, dict(entry.split("=", 1) for entry in others)
    )


COMMANDS = (
    discover_hosts,
    keep_storefronts,
    shard_product_ids,
    list_pending,
    process_responses,
    show_ledger,
    reset_ledger,
    load_records,
    dedupe_products,
    build_catalog,
    export_catalog,
    load_products,
    export_events,
    export_collections,
    archive_events,
    compact_jsonl,
    discover_fields,
    load_events,
    dump_to_sales,
    load_rates,
    build_warehouse,
    check_warehouse,
    refresh,
    merge_fact,
    report,
    recommend_products,
    score_sessions,
    forecast_orders,
    stream,
)
