"""Full refresh of the shop's data. Each stage reads the output written by upstream stages."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.urls import DEFAULT_BRAND
from shopmill.plans.catalog import products
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.ledger import get_latest_entries
from shopmill.plans.crawl.run import CrawlStore
from shopmill.plans.discovery import hosts, product_ids
from shopmill.plans.documents import export, load
from shopmill.plans.documents.normalise import with_normalised_document
from shopmill.plans.warehouse import build, quality
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.sources.files import write_csv, write_table
from shopmill.sources.tables import read_for_parsing, read_table

# A core table is its deduplicated staging view, so both have the same distinct product count.
_PRODUCT_COUNT_SOURCES = build.STAGING_VIEW_TO_TABLE | {
    "stg_fact_sales_order": "fact_sales_order"
}


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed datasets, keyed by name, and the warehouse's data quality results."""

    datasets: dict[str, DataFrame]
    checks: quality.QualityReport

    def summary(self) -> DataFrame:
        """Return revenue and row, product and failure counts per dataset; null if inapplicable."""
        stats = reduce(DataFrame.union, map(self._figures_of, self.datasets))
        per_model = self.checks.results.groupBy(F.col("model").alias("dataset"))
        return stats.join(
            per_model.agg(F.sum("failures").alias("failures")), "dataset", "left"
        )

    def _figures_of(self, name: str) -> DataFrame:
        precomputed_totals = self.checks.totals.get(name, {})
        source = _PRODUCT_COUNT_SOURCES.get(name, name) if precomputed_totals else name
        return _summarise_dataset(name, self.datasets[source], precomputed_totals)


def refresh_shop(
    data_dir: str,
    location: str,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    brand: str = DEFAULT_BRAND,
) -> RefreshResult:
    """Load events, build the crawl frontier and catalog, then build and validate the warehouse.

    All outputs except the warehouse are written under `location`. The crawl resumes from the
    ledger there and every other output is overwritten, so an interrupted refresh is safe to
    rerun. Failed quality checks do not abort the refresh.
    """
    spark = warehouse.spark
    table_paths = {
        name: f"{location}/{name}.parquet" for name in ("shop_events", "raw_products")
    }
    events = write_table(
        _load_all_events(spark, data_dir, f"{location}/export"),
        table_paths["shop_events"],
    )

    hosts.save_storefronts(hosts.get_distinct_hosts(events), f"{location}/hosts", brand)
    product_ids.save_shards(
        product_ids.get_distinct_product_ids(events), f"{location}/product_ids"
    )
    frontier = Frontier.from_csv(spark, f"{location}/hosts", f"{location}/product_ids")

    store = CrawlStore.at(spark, f"{location}/crawl")
    if not store.ledger.is_written():
        store.ledger.replace(
            get_latest_entries(read_table(spark, data_dir, "crawl_ledger"))
        )
    responses = read_for_parsing(spark, data_dir, "page_responses")
    files = read_for_parsing(spark, data_dir, "page_files")
    catalog = products.build_catalog(
        frontier, responses, store, f"{location}/products", files
    )
    write_csv(catalog.load.unreadable_files, f"{location}/unreadable_files")
    write_table(
        products.as_raw_products(catalog.products.table), table_paths["raw_products"]
    )

    raw = build.RawTables.read(spark, data_dir, warehouse, **table_paths)
    datasets = build.build_warehouse(raw, warehouse, rules) | {
        "events": events,
        "hosts": frontier.hosts,
        "product_ids": frontier.product_ids,
        "pending_pairs": write_table(
            frontier.pending(store.ledger.read()), f"{location}/pending"
        ),
        "page_records": catalog.load.table,
        "raw_products": raw.raw_products,
    }
    checks = quality.check_warehouse(
        warehouse,
        copies=build.STAGING_VIEW_TO_TABLE,
        totals_of=_build_summary_aggregates,
    )
    return RefreshResult(datasets, checks)


def _load_all_events(
    spark: SparkSession, data_dir: str, export_location: str
) -> DataFrame:
    """Export the dump, read it back and union it with the typed event log."""
    dump = read_for_parsing(spark, data_dir, "event_documents")
    export.export_documents(with_normalised_document(dump), export_location)
    loaded = load.with_event_columns(export.read_export(spark, export_location)).drop(
        "document"
    )
    return (
        read_table(spark, data_dir, "shop_events").select(loaded.columns).union(loaded)
    )


def _build_summary_aggregates(rows: DataFrame) -> dict[str, Column]:
    totals = {"row_count": F.count("*")}
    if "line_total_usd" in rows.columns:
        totals["revenue_usd"] = sum_or_zero("line_total_usd")
    return totals


def _summarise_dataset(
    name: str, rows: DataFrame, precomputed_totals: dict[str, float]
) -> DataFrame:
    """Build one summary row. Given `precomputed_totals`, scan `rows` only to count products."""
    keys = [key for key in ("product_key", "product_id") if key in rows.columns]
    distinct_products = F.count_distinct(keys[0]) if keys else F.lit(None)
    totals = {
        metric: F.lit(value) for metric, value in precomputed_totals.items()
    } or _build_summary_aggregates(rows)
    source = (
        rows if keys or not precomputed_totals else rows.sparkSession.range(0, 1, 1, 1)
    )
    return source.select(
        F.lit(name).alias("dataset"),
        totals["row_count"].cast("long").alias("row_count"),
        distinct_products.cast("long").alias("products"),
        totals.get("revenue_usd", F.lit(None)).cast("double").alias("revenue_usd"),
    )
