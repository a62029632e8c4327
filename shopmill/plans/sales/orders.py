"""Reports built directly from deduplicated paid order events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_local_number
from shopmill.operators.baskets import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from shopmill.operators.joins import lookup_join
from shopmill.plans.warehouse.dimensions import get_valid_locations
from shopmill.plans.warehouse.fact import checkouts, extract_product_items
from shopmill.plans.warehouse.rates import join_preferred_rate


def build_corrected_sales_lines(
    events: DataFrame, ip_locations: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one corrected sales line per order event, product and currency.

    Unlike the standard fact table, this deduplicates events, keeps sales with no location, parses
    localised prices, weights each item by its own quantity and applies a single exchange rate.
    """
    orders = checkouts(events).select(
        F.col("_id").alias("event_id"), "ip", "cart_products"
    )
    lines = (
        extract_product_items(orders.distinct())
        .groupBy("event_id", "ip", "product_key", "currency")
        .agg(
            F.sum("amount").alias("quantity"),
            F.sum(F.col("amount") * as_local_number("price")).alias("local_total"),
        )
    )
    locations_by_ip = get_valid_locations(ip_locations).groupBy("ip")
    with_country = lookup_join(
        lines,
        locations_by_ip.agg(F.min("country_short").alias("country_short")),
        ["ip"],
    )
    return join_preferred_rate(with_country, rates).select(
        "event_id",
        "product_key",
        "currency",
        "country_short",
        "rate",
        "quantity",
        (F.col("rate") * F.col("local_total")).alias("line_total_usd"),
    )


def find_products_bought_together(
    events: DataFrame, top_k: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Find the `top_k` products most often bought with each product, with confidence and lift."""
    top_pairs = find_top_cooccurring_items(
        _extract_basket_items(events), top_k, min_baskets
    )
    return top_pairs.withColumnsRenamed(
        {"item": "product_key", "partner": "partner_key"}
    )


def frequent_product_sets(
    events: DataFrame, max_size: int = 4, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of purchased products as candidates for bundles."""
    return find_frequent_itemsets(
        _extract_basket_items(events), max_size, min_baskets
    ).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_set"),
        F.size("items").cast("long").alias("set_size"),
        "basket_count",
        "support",
    )


def _extract_basket_items(events: DataFrame) -> DataFrame:
    items = F.col("cart_products.product_id").alias("items")
    return checkouts(events).select(F.col("_id").alias("basket"), items).distinct()
