"""The reporting marts behind the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import date_key_to_day_of_month
from shopmill.functions.text import UNKNOWN
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import first_per_key, last_per_key
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules

# The catalog's sentinel value for a product whose gender was never set.
UNSET_GENDER = "false"


def total_revenue(fact: DataFrame) -> DataFrame:
    """Return one row with the sum of all line totals, which is null if there are none."""
    return fact.agg(F.sum("line_total_usd").alias("total_revenue"))


def daily_quantities(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum the units sold per reporting day."""
    return _aggregate_by_reporting_day(
        fact, rules, F.sum("product_quantity").alias("total_quantity_per_day")
    )


def daily_orders(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count distinct orders per reporting day. A day's unparsable order IDs count as one order."""
    return _aggregate_by_reporting_day(
        fact, rules, F.count_distinct("order_key").alias("total_orders_per_day")
    )


def daily_avg_quantity(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return units sold per reporting day with the overall daily average, sorted by day."""
    # The number of days is bounded, and collecting them into an array avoids a second fact scan.
    summary = daily_quantities(fact, rules).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("days"),
        F.avg("total_quantity_per_day").alias("average_total_quantity_per_day"),
    )
    return summary.select(F.inline("days"), "average_total_quantity_per_day")


def daily_avg_orders(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the average order count across reporting days that have sales."""
    daily_counts = daily_orders(fact, rules)
    return daily_counts.agg(
        F.avg("total_orders_per_day").alias("avg_total_orders_per_day")
    )


def filter_products_with_gender(products: DataFrame) -> DataFrame:
    """Keep product rows with a known gender."""
    return products.filter(~F.col("product_gender").isin(UNKNOWN, UNSET_GENDER))


def sales_by_gender(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per sales line and matching product version with a known gender."""
    joined = lookup_join(
        fact, filter_products_with_gender(products), ["product_key"], "inner"
    )
    return joined.select("product_key", "product_gender")


def sales_by_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per sales line and matching location; unmatched lines get a null location."""
    joined = lookup_join(
        fact, locations.withColumn("place_key", F.col("location_key")), ["location_key"]
    )
    return joined.select(
        F.col("place_key").alias("location_key"), "region", "city", "ip_address"
    )


def get_top_line_per_product(fact: DataFrame) -> DataFrame:
    """Return each product's sales line with the highest total, breaking ties by highest price."""
    lines = fact.select("product_key", "product_price_usd", "line_total_usd")
    return last_per_key(lines, ["product_key"], ["line_total_usd", "product_price_usd"])


def product_top_ten(fact: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top named products, ranked by largest single sales line, not total revenue."""
    named_products = products.select(
        "product_key", "product_name", "product_gender"
    ).filter(
        (F.col("product_name") != UNKNOWN) & (F.col("product_gender") != UNSET_GENDER)
    )
    labels = first_per_key(
        named_products, ["product_key"], ["product_name", "product_gender"]
    )
    top_lines = get_top_line_per_product(fact).join(labels, "product_key")
    top_products = top_lines.orderBy(
        F.desc_nulls_last("line_total_usd"), "product_key"
    ).limit(limit)
    return top_products.select(
        "product_key",
        "product_name",
        "product_price_usd",
        "product_gender",
        "line_total_usd",
    )


def _aggregate_by_reporting_day(
    fact: DataFrame, rules: Rules, measure: Column
) -> DataFrame:
    """Aggregate by reporting day (default: day of month, so 5 April and 5 May share a group)."""
    day = (
        F.col("date_key")
        if rules.calendar_days
        else date_key_to_day_of_month("date_key")
    )
    return fact.filter(F.isnotnull("date_key")).groupBy(day.alias("date")).agg(measure)
