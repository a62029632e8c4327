"""Data quality checks on the paid orders that feed the sales fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_local_number, as_number, sum_or_zero
from shopmill.functions.text import trim_to_null
from shopmill.operators.joins import lookup_join
from shopmill.plans.warehouse.dimensions import get_valid_locations
from shopmill.plans.warehouse.fact import cart_items, filter_paid_orders
from shopmill.plans.warehouse.rates import RATE_COLUMN


def compare_price_parsing(events_df: DataFrame) -> DataFrame:
    """Compare the fact table's strict parsing with locale-aware parsing for each sale price."""
    prices_df = (
        cart_items(filter_paid_orders(events_df))
        .select(F.col("price").alias("price_text"))
        .dropna()
    )
    return prices_df.groupBy("price_text").agg(
        F.count("*").alias("item_count"),
        as_number("price_text").alias("strict_price"),
        as_local_number("price_text").alias("local_price"),
    )


def audit_cart_items(
    events_df: DataFrame, ip_locations_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Count each sold item once, grouped by currency and the first check it fails, if any."""
    location_counts_df = (
        get_valid_locations(ip_locations_df)
        .groupBy("ip")
        .agg(F.count("*").alias("places"))
    )
    rates_by_currency = rates_df.groupBy(F.col("currency_symbol").alias("currency"))
    items_df = cart_items(
        lookup_join(filter_paid_orders(events_df), location_counts_df, ["ip"])
    )
    items_df = lookup_join(
        items_df,
        rates_by_currency.agg(F.count_distinct(RATE_COLUMN).alias("rates")),
        ["currency"],
    )
    finding = (
        F.when(F.isnull("product_key"), "no_product")
        .when(F.isnull("places"), "unlocated")
        .when(F.col("places") > 1, "several_places")
        .when(F.isnull("amount"), "no_amount")
        .when(as_number("price").isNull(), "unreadable_price")
        .when(F.zeroifnull("rates") == 0, "no_rate")
        .when(F.col("rates") > 1, "several_rates")
        .otherwise("clean")
    )
    return items_df.groupBy("currency", finding.alias("finding")).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("_id").alias("event_count"),
        sum_or_zero("amount").alias("quantity"),
    )


def find_duplicate_checkouts(events_df: DataFrame) -> DataFrame:
    """Return the orders recorded more than once for an IP, as duplicate rows or resent events."""
    orders_df = filter_paid_orders(events_df).withColumn(
        "order_id", trim_to_null("order_id")
    )
    checkout_counts_df = (
        orders_df.dropna(subset=["ip", "order_id"])
        .groupBy("ip", "order_id", "_id", "local_time", "time_stamp")
        .count()
    )
    summary_df = checkout_counts_df.groupBy("ip", "order_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("event_count"),
        F.count_distinct("local_time").alias("local_times"),
        F.min("_id").alias("first_event_id"),
        F.min("time_stamp").alias("first_time"),
        F.max("time_stamp").alias("last_time"),
    )
    return summary_df.filter("row_count > 1")
