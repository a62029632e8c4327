"""Catalog coverage and near-duplicate detection."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_integer
from shopmill.functions.text import distinct_words, is_known, trimmed
from shopmill.operators.joins import lookup_join
from shopmill.operators.similarity import find_similar_pairs
from shopmill.plans.discovery.product_ids import filter_product_events

NEAR_DUPLICATE_SIMILARITY = Fraction(3, 4)


def compute_catalog_coverage(
    events: DataFrame, raw_products: DataFrame, crawl_product_ids: DataFrame
) -> DataFrame:
    """Return the event count and catalog coverage status of each product id in the events."""
    traffic = filter_product_events(events).groupBy("product_id")
    traffic = traffic.agg(F.count_distinct("_id").alias("event_count"))
    crawl_list = crawl_product_ids.distinct().withColumn("on_crawl_list", F.lit(True))
    catalog_stats = raw_products.groupBy(F.col("product_id").alias("product_key")).agg(
        F.count("*").alias("catalog_rows"), F.bool_or(is_known("name")).alias("named")
    )
    flagged_traffic = traffic.join(crawl_list, "product_id", "left")
    keyed_traffic = flagged_traffic.withColumn("product_key", as_integer("product_id"))
    traffic_with_catalog = lookup_join(keyed_traffic, catalog_stats, ["product_key"])
    coverage = (
        F.when(F.isnull("product_key"), "bad_id")
        .when(F.isnull("catalog_rows"), "missing")
        .when(F.col("named"), "covered")
        .otherwise("nameless")
    )
    return traffic_with_catalog.select(
        "product_id",
        "event_count",
        "catalog_rows",
        coverage.alias("coverage"),
        "on_crawl_list",
    ).fillna({"catalog_rows": 0, "on_crawl_list": False})


def find_near_duplicate_products(
    raw_products: DataFrame, threshold: Fraction = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Find all product pairs whose name tokens have an exact Jaccard similarity >= `threshold`."""
    named_products = raw_products.filter(F.isnotnull("product_id") & is_known("name"))
    name_tokens = named_products.groupBy(F.col("product_id").alias("key")).agg(
        distinct_words(F.min(trimmed("name"))).alias("tokens")
    )
    return find_similar_pairs(name_tokens, threshold).withColumnRenamed(
        "key", "product_key"
    )
