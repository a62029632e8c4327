"""Entry points that run the catalog jobs on a directory of raw tables, writing to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.catalog import comparison, coverage, export, products, records
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.queries import read_pages, create_scratch_store
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_for_parsing, read_table

_SELECTED_RECORD_COLUMNS = (
    "product_id",
    *records.LOAD_ORDER,
    "name",
    "price",
    "status",
)
_COMPARED_FIELDS = ("name", "min_price_format", "visible_contents", "page_title")


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record files saved by previous crawls."""
    return read_for_parsing(spark, data_dir, "page_files")


def load_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved records into a table, skipping malformed files."""
    load_report = records.append_records(
        read_files(spark, data_dir), f"{create_scratch_dir(spark)}/records"
    )
    columns = [*records.LOAD_ORDER, *records.MAIN_FIELDS, "field_count"]
    return records.with_field_count(load_report.table).select(*columns)


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the saved records by product id and write the products table."""
    return _build_products_table(spark, data_dir).select(
        *_SELECTED_RECORD_COLUMNS, "group_records"
    )


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the products as JSONL and CSV, and return the rows read back from both."""
    catalog_export = export.export_catalog(
        _build_products_table(spark, data_dir), create_scratch_dir(spark)
    )
    rows = catalog_export.read_back(spark, ["product_id", *_COMPARED_FIELDS])
    return rows.select("file_format", "product_id", "has_id", *_COMPARED_FIELDS)


def load_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the products table to the typed `raw_products` schema that the warehouse reads."""
    return products.as_raw_products(_build_products_table(spark, data_dir))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from the crawl frontier and stored responses to one row per product."""
    report = products.build_catalog(
        Frontier.from_tables(spark, data_dir),
        read_pages(spark, data_dir),
        create_scratch_store(spark, data_dir),
        f"{create_scratch_dir(spark)}/products",
        older_files=read_files(spark, data_dir),
    )
    return report.products.table.select(
        *_SELECTED_RECORD_COLUMNS, "from_run", "group_records"
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage for the products referenced in shop events."""
    table_names = ("shop_events", "raw_products", "crawl_product_ids")
    return coverage.compute_catalog_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return coverage.find_near_duplicate_products(
        read_table(spark, data_dir, "raw_products")
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare freshly fetched pages with the saved records."""
    return comparison.detect_catalog_changes(
        read_pages(spark, data_dir), read_files(spark, data_dir)
    )


def storefront_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's list price across storefronts, in USD."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return comparison.compute_storefront_price_spread(
        read_files(spark, data_dir), rates
    )


def _build_products_table(spark: SparkSession, data_dir: str) -> DataFrame:
    page_records = records.read_records(read_files(spark, data_dir))
    return products.write_products(
        page_records, f"{create_scratch_dir(spark)}/products"
    ).table
