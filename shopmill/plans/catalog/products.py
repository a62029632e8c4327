"""Build the products table, with one complete record per product id."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmill.functions.dates import utc_literal
from shopmill.functions.json_text import text_fields
from shopmill.functions.numbers import as_integer
from shopmill.operators.keyed import first_per_key
from shopmill.plans.catalog.records import LOAD_ORDER, LoadReport, append_records
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.run import CrawlRun, CrawlStore, run_crawl
from shopmill.sources.files import observe_metrics, write_table
from shopmill.sources.schemas import RAW_SCHEMAS
from shopmill.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProductsReport:
    """Result of writing the products table. Empty input logs an error and overwrites nothing."""

    written: int
    table: DataFrame


@dataclass(frozen=True)
class CatalogReport:
    """Reports from the crawl, load and write stages of a catalog build."""

    crawl: CrawlRun
    load: LoadReport
    products: ProductsReport


def deduplicate_products(records: DataFrame, prefer_payload: bool = False) -> DataFrame:
    """Keep the first loaded record per `product_id`, with the group size in `group_records`.

    Records with a null id form one group. Status records rank like any other record unless
    `prefer_payload` is set, in which case they are used only for products with no payload record.
    """
    order_by = [F.isnotnull("status"), *LOAD_ORDER] if prefer_payload else LOAD_ORDER
    return first_per_key(records, ["product_id"], order_by, group_records=F.count("*"))


def write_products(
    records: DataFrame, location: str, prefer_payload: bool = False
) -> ProductsReport:
    """Overwrite the products table with one complete record per product."""
    products = deduplicate_products(records, prefer_payload)
    if records.isEmpty():
        log.error("There are no records, so the products table is left as it was")
        return ProductsReport(0, products)
    products, metrics = observe_metrics(products, written=F.count("*"))
    table = write_table(products, location)
    log.info("Wrote %(written)d products", metrics.get)
    return ProductsReport(metrics.get["written"], table)


def as_raw_products(products: DataFrame) -> DataFrame:
    """Convert products to the `raw_products` schema that the warehouse is built from."""
    columns = StructType.fromDDL(RAW_SCHEMAS["raw_products"]).names
    extracted_fields = products.select(
        F.inline(F.array(text_fields("record", columns)))
    )
    return extracted_fields.withColumn("product_id", as_integer("product_id"))


def build_catalog(
    frontier: Frontier,
    responses: DataFrame,
    store: CrawlStore,
    location: str,
    older_files: DataFrame | None = None,
    extracted_at: datetime | None = None,
    prefer_payload: bool = False,
) -> CatalogReport:
    """Run the crawl on stored responses and rebuild the products table from all saved records.

    `older_files` holds record files that predate the store; a stored record overrides the file
    with the same name. `from_run` flags records with this run's timestamp, so pass the same
    `extracted_at` when resuming. The job is safe to rerun at any point.
    """
    crawl = run_crawl(frontier, responses, store, extracted_at)
    is_current_run = F.col("extracted_at") == utc_literal(crawl.extracted_at)
    files = store.records.read().select(
        "file_name", "file_text", is_current_run.alias("from_run")
    )
    if older_files is not None:
        unmatched_files = older_files.join(
            files.select("file_name"), "file_name", "left_anti"
        )
        files = files.unionByName(unmatched_files.withColumn("from_run", F.lit(False)))
    records_location = f"{create_scratch_dir(responses.sparkSession)}/records"
    load_report = append_records(files, records_location, store_unreadable=True)
    return CatalogReport(
        crawl, load_report, write_products(load_report.table, location, prefer_payload)
    )
