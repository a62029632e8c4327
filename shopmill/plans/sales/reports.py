"""Sales reports by day, location and product.

Unlike the marts, these reports deduplicate dimension keys to avoid join fan-out.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.dates import date_key_to_date, date_key_to_month
from shopmill.functions.keys import MISSING_KEY
from shopmill.functions.numbers import sum_or_zero, to_cents
from shopmill.functions.text import UNKNOWN
from shopmill.operators.columns import with_placeholder_rows
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import first_per_key, top_per_key

# The rank error of an approximate quantile is at most the order count divided by this value.
QUANTILE_ACCURACY = 1_000

_LOCATION_COLUMNS = ("country_name", "region", "city")


def aggregate_daily_sales(fact: DataFrame) -> DataFrame:
    """Aggregate lines, distinct orders, units and revenue by `date_key`; nulls form one group."""
    return fact.groupBy("date_key").agg(
        F.count("*").alias("sales_lines"),
        F.count_distinct("order_key").alias("order_count"),
        F.sum("product_quantity").alias("quantity"),
        F.sum("line_total_usd").alias("revenue_usd"),
    )


def build_sales_calendar(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily sales with a seven-day moving average and a running total."""
    daily_sales = aggregate_daily_sales(
        fact.filter(F.isnotnull("date_key"))
    ).withColumn("day", date_key_to_date("date_key"))
    # The unpartitioned windows below are safe because there is only one row per day.
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day"
    )
    gap_filled = daily_sales.withColumn("until", fill_end_date).withColumn(
        "sales_date", F.explode(F.sequence("day", "until"))
    )
    measures = [
        F.coalesce(
            F.when(F.col("sales_date") == F.col("day"), F.col(name)), F.lit(0)
        ).alias(name)
        for name in ("order_count", "quantity", "revenue_usd")
    ]
    date_window = Window.orderBy("sales_date")
    return gap_filled.select("sales_date", *measures).select(
        "*",
        F.avg("revenue_usd")
        .over(date_window.rowsBetween(-6, 0))
        .alias("revenue_mean_7d"),
        F.sum("revenue_usd").over(date_window).alias("revenue_to_date"),
    )


def build_location_rollup(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up lines, orders, buyers and revenue by city, region and country, with a grand total."""
    unique_locations = first_per_key(
        locations.select("location_key", *_LOCATION_COLUMNS),
        ["location_key"],
        _LOCATION_COLUMNS,
    )
    orders = fact.groupBy("location_key", "order_key", "ip_address").agg(
        F.count("*").alias("lines"), F.sum("line_total_usd").alias("revenue")
    )
    # Add a placeholder row because Spark's rollup returns no grand total for empty input.
    with_location = with_placeholder_rows(
        lookup_join(orders, unique_locations, ["location_key"]), "city", [None]
    )
    level = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("region") == 0, "region")
        .when(F.grouping("country_name") == 0, "country")
        .otherwise("total")
    )
    rollup = with_location.rollup(*_LOCATION_COLUMNS).agg(
        level.alias("place_level"),
        sum_or_zero("lines").alias("sales_lines"),
        F.count_distinct("order_key").alias("order_count"),
        F.count_distinct("ip_address").alias("buyers"),
        sum_or_zero("revenue").alias("revenue_usd"),
    )
    return rollup.filter("sales_lines > 0 OR place_level = 'total'").select(
        "place_level",
        *_LOCATION_COLUMNS,
        "sales_lines",
        "order_count",
        "buyers",
        "revenue_usd",
    )


def build_product_cube(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by month, category and gender, with all subtotals."""
    attributes = ["category_name", "product_gender"]
    unique_products = first_per_key(
        products.select("product_key", *attributes), ["product_key"], attributes
    )
    monthly_sales = (
        fact.filter(F.isnotnull("date_key"))
        .groupBy(date_key_to_month("date_key").alias("sales_month"), "product_key")
        .agg(
            F.count("*").alias("lines"),
            F.sum("product_quantity").alias("units"),
            F.sum("line_total_usd").alias("revenue"),
        )
    )
    with_attributes = lookup_join(
        monthly_sales, unique_products, ["product_key"]
    ).fillna(UNKNOWN, attributes)
    return with_attributes.cube("sales_month", *attributes).agg(
        F.sum("lines").alias("sales_lines"),
        F.count_distinct("product_key").alias("products"),
        sum_or_zero("units").alias("quantity"),
        sum_or_zero("revenue").alias("revenue_usd"),
    )


def get_top_products_by_country(
    fact: DataFrame, locations: DataFrame, products: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return the `top_k` products by total revenue in each buyer country."""
    countries = locations.groupBy("location_key").agg(
        F.min("country_name").alias("country_name")
    )
    product_names = products.groupBy("product_key").agg(
        F.min("product_name").alias("product_name")
    )
    totals = (
        lookup_join(fact, countries, ["location_key"])
        .groupBy("country_name", "product_key")
        .agg(
            sum_or_zero("product_quantity").alias("quantity"),
            sum_or_zero("line_total_usd").alias("revenue_usd"),
        )
    )
    order_by = [to_cents("revenue_usd").desc(), "product_key"]
    top_products = top_per_key(totals, ["country_name"], order_by, top_k, "sales_rank")
    with_names = lookup_join(top_products, product_names, ["product_key"]).fillna(
        UNKNOWN, ["product_name"]
    )
    return with_names.select(
        "country_name",
        "sales_rank",
        "product_key",
        "product_name",
        "quantity",
        "revenue_usd",
    )


def estimate_order_value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of order value per month and currency."""
    lines = fact.dropna(subset=["date_key", "line_total_usd"])
    orders = (
        lines.filter(F.col("order_key") != MISSING_KEY)
        .groupBy(
            date_key_to_month("date_key").alias("sales_month"),
            "product_currency",
            "order_key",
        )
        .agg(F.sum("line_total_usd").alias("value"))
    )
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return orders.groupBy("sales_month", "product_currency").agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[i].alias(name)
            for i, name in enumerate(["p50_usd", "p90_usd", "p99_usd"])
        ),
    )
