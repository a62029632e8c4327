"""Catalog change detection and price comparison across storefronts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.json_text import string_fields
from shopmill.functions.numbers import as_number
from shopmill.functions.text import ascii_lower
from shopmill.functions.urls import record_name
from shopmill.operators.columns import with_column_no_pushdown
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import first_per_key
from shopmill.plans.catalog.records import LOAD_ORDER, read_records
from shopmill.plans.crawl import PAIR_KEYS
from shopmill.plans.crawl.attempts import NOT_FOUND
from shopmill.plans.crawl.records import (
    PAYLOAD,
    compute_page_outcomes,
    with_payload_fields,
)
from shopmill.plans.warehouse.rates import RATE_COLUMN


def detect_catalog_changes(responses: DataFrame, files: DataFrame) -> DataFrame:
    """Return the crawl pairs that are withdrawn, new, repriced or renamed versus saved records."""
    outcomes = compute_page_outcomes(responses).filter(
        F.col("outcome").isin(NOT_FOUND, PAYLOAD)
    )
    fetched_pages = with_payload_fields(outcomes, "name", "price").select(
        *PAIR_KEYS,
        "outcome",
        record_name(*PAIR_KEYS).alias("file_name"),
        F.col("name").alias("new_name"),
        F.col("price").alias("new_price"),
    )
    saved_records = (
        read_records(files)
        .filter("record_index = 0 AND status IS NULL")
        .selectExpr(
            "file_name", "true AS was_listed", "name AS old_name", "price AS old_price"
        )
    )
    change_type = (
        F.when(F.col("outcome") == NOT_FOUND, F.when(F.col("was_listed"), "withdrawn"))
        .when(F.isnull("was_listed"), "new")
        .when(F.col("old_price") != F.col("new_price"), "repriced")
        .when(F.col("old_name") != F.col("new_name"), "renamed")
    )
    changes = fetched_pages.join(saved_records, "file_name", "left").withColumn(
        "change_type", change_type
    )
    return changes.filter(F.isnotnull("change_type")).select(
        *PAIR_KEYS, "change_type", "old_name", "new_name", "old_price", "new_price"
    )


def compute_storefront_price_spread(files: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the USD list price range of each product offered by two or more storefronts."""
    store_code = string_fields("record", ["store_code"])["store_code"]
    offers = (
        with_column_no_pushdown(read_records(files), "store_code", store_code)
        .withColumn("price", as_number("price"))
        .filter("product_id IS NOT NULL AND store_code IS NOT NULL AND price > 0")
        .select("product_id", "store_code", "price", *LOAD_ORDER)
    )
    deduplicated_offers = first_per_key(
        offers, ["product_id", "store_code"], LOAD_ORDER
    )
    rates_by_country = rates.filter(F.col(RATE_COLUMN) > 0).groupBy(
        ascii_lower("country_code").alias("country")
    )
    usd_offers = lookup_join(
        deduplicated_offers.withColumn("country", ascii_lower("store_code")),
        rates_by_country.agg(F.min(RATE_COLUMN).alias("rate")),
        ["country"],
        "inner",
    ).withColumn("price_usd", F.col("price") * F.col("rate"))
    # Only stores with an exchange rate remain, which bounds the group size for the exact median.
    spread = usd_offers.groupBy("product_id").agg(
        F.count("*").alias("store_count"),
        F.min("price_usd").alias("min_price_usd"),
        F.median("price_usd").alias("median_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        F.min_by("store_code", F.struct("price_usd", "store_code")).alias(
            "cheapest_store"
        ),
    )
    return spread.filter("store_count > 1")
