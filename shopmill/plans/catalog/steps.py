"""Individual steps of the catalog build, run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.plans.catalog import products, records
from shopmill.plans.catalog.queries import read_files
from shopmill.plans.crawl.queries import read_pages
from shopmill.plans.crawl.records import compute_page_outcomes, page_records
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def get_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate saved records by product id, keeping the first record in full."""
    return products.deduplicate_products(
        records.read_records(read_files(spark, data_dir))
    )


def appended_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved records, append the newly crawled ones, and return the resulting table."""
    location = f"{create_scratch_dir(spark)}/records"
    new_records = page_records(
        compute_page_outcomes(read_pages(spark, data_dir)), F.col("fetched_at")
    )
    records.append_records(read_files(spark, data_dir), location)
    table = records.append_records(
        new_records.select("file_name", "file_text"), location
    ).table
    return table.select(*records.LOAD_ORDER, *records.MAIN_FIELDS)


def all_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved records with the raw catalog rows, filling missing columns with null."""
    saved_records = records.read_records(read_files(spark, data_dir)).drop("record")
    raw_products = read_table(spark, data_dir, "raw_products")
    raw_products = raw_products.withColumn(
        "product_id", F.col("product_id").cast("string")
    )
    return saved_records.unionByName(raw_products, allowMissingColumns=True)
