"""Individual warehouse build steps over raw tables, for tracing a metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import date_key, date_parts
from shopmill.functions.keys import integer_key, surrogate_key
from shopmill.functions.numbers import as_number
from shopmill.functions.text import clean_name, clean_text, or_unknown
from shopmill.operators.columns import attach_scalar
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import drop_conflicting_keys, find_duplicate_keys
from shopmill.plans.warehouse import build, dimensions, fact, marts, quality, rates
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.plans.warehouse.queries import (
    derive_dates,
    derive_fact,
    derive_locations,
    derive_products,
)
from shopmill.sources.tables import read_table


def raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw product table with its declared schema."""
    return read_table(spark, data_dir, "raw_products")


def cleaned_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned name of each product."""
    cleaned_name = clean_name("name").alias("product_name")
    return raw_catalog(spark, data_dir).select("product_id", "name", cleaned_name)


def cleaned_product_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each product's descriptive attributes and replace blanks with `Unknown`."""
    attributes = ("category_name", "collection", "product_type", "gender")
    cleaned_columns = (
        clean_text(attribute).alias(attribute) for attribute in attributes
    )
    return raw_catalog(spark, data_dir).select("product_id", *cleaned_columns)


def gendered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with a known gender, as used by the gender mart."""
    return marts.filter_products_with_gender(derive_products(spark, data_dir))


def unambiguous_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with a unique key, which cannot cause fan-out when joined to sales."""
    return drop_conflicting_keys(derive_products(spark, data_dir), ["product_key"])


def distinct_ip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated IP location table."""
    return read_table(spark, data_dir, "ip_locations").distinct()


def valid_ip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the IP table that have a valid location."""
    return dimensions.get_valid_locations(read_table(spark, data_dir, "ip_locations"))


def dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events used to build the date dimension."""
    return dimensions.filter_dated_events(_read_events(spark, data_dir)).select(
        "_id", "time_stamp"
    )


def event_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date key of every event."""
    return _read_events(spark, data_dir).select(
        "_id", date_key("time_stamp").alias("date_key")
    )


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of every event that has a timestamp."""
    return dated_events(spark, data_dir).select("_id", *date_parts("time_stamp"))


def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events used to build the user dimension."""
    events = dimensions.get_identified_events(_read_events(spark, data_dir))
    return events.select("_id", "user_key", "email_address")


def users_with_several_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email counts for users excluded from the user dimension for having multiple emails."""
    user_emails = dimensions.get_user_emails(_read_events(spark, data_dir))
    return find_duplicate_keys(user_emails, ["user_key"], "address_count")


def checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid orders that have a cart, with the number of cart items."""
    cart_size = F.size("cart_products").cast("long").alias("cart_items")
    return _read_checkouts(spark, data_dir).select(
        "_id", "ip", "order_id", "time_stamp", cart_size
    )


def order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's order-level columns, aliased to their warehouse names."""
    return _read_checkouts(spark, data_dir).selectExpr(
        "_id AS event_id", "ip AS ip_address", "time_stamp AS ordered_at", "local_time"
    )


def order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's raw user and order IDs with their derived integer keys."""
    key_columns = {
        "user_key": integer_key("user_id_db"),
        "order_key": integer_key("order_id"),
    }
    return (
        _read_checkouts(spark, data_dir)
        .select("_id", "user_id_db", "order_id")
        .withColumns(key_columns)
    )


def located_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checkout and IP location, with the number of matching IP table rows."""
    orders = _read_checkouts(spark, data_dir).select("_id", "ip")
    return fact.join_locations(orders, read_table(spark, data_dir, "ip_locations"))


def sold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sold cart item with a non-null product key."""
    return _read_product_items(spark, data_dir).select(
        "_id", "product_key", "amount", "price", "currency"
    )


def sold_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item's raw price string and the parsed value used in the fact table."""
    parsed_price = F.coalesce(as_number("price"), F.lit(0.0)).alias("counted_price")
    return _read_product_items(spark, data_dir).select(
        "_id", "product_key", "price", parsed_price
    )


def sales_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three components of each sold item's hash key, cast to strings."""
    key_parts = (
        F.col(name).cast("string") for name in ("ip", "order_id", "product_key")
    )
    return _read_product_items(spark, data_dir).select("_id", *key_parts)


def sales_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash key of each sold item."""
    hash_key = surrogate_key("ip", "order_id", "product_key")
    return sales_key_parts(spark, data_dir).withColumn("sales_hash_key", hash_key)


def cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lines in their original currency, before the location join."""
    mean_price = F.col("price_sum") / F.col("item_count")
    return fact.cart_lines(_read_events(spark, data_dir)).select(
        *fact.LINE_GROUP_KEYS,
        "quantity",
        mean_price.alias("mean_price"),
        (mean_price * F.col("quantity")).alias("line_total"),
    )


def lines_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart line to every exchange rate row that matches its currency symbol."""
    exchange_rates = read_table(spark, data_dir, "exchange_rates")
    return rates.join_all_rates(
        cart_lines(spark, data_dir), exchange_rates, repeats=True
    )


def lines_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cart line's total to USD, once per matching exchange rate row."""
    return lines_with_rates(spark, data_dir).select(
        *fact.LINE_GROUP_KEYS,
        or_unknown("listed_symbol").alias("product_currency"),
        (F.col("line_total") * F.col("rate")).alias("line_total_usd"),
    )


def sales_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the product dimension, with one row per matching product version."""
    products = derive_products(spark, data_dir)
    return lookup_join(derive_fact(spark, data_dir), products, ["product_key"], "inner")


def sales_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the date dimension, dropping rows without a date."""
    dates = derive_dates(spark, data_dir)
    return lookup_join(derive_fact(spark, data_dir), dates, ["date_key"], "inner")


def sales_with_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the fact table to the location dimension, with one row per matching location."""
    return lookup_join(
        derive_fact(spark, data_dir),
        derive_locations(spark, data_dir),
        ["location_key"],
    )


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with total units sold and total revenue."""
    return derive_fact(spark, data_dir).agg(
        F.sum("product_quantity").alias("quantity"),
        F.sum("line_total_usd").alias("revenue_usd"),
    )


def daily_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units sold per day of the month."""
    return marts.daily_quantities(derive_fact(spark, data_dir))


def mean_daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean of the daily quantities."""
    mean_quantity = F.avg("total_quantity_per_day").alias(
        "average_total_quantity_per_day"
    )
    return daily_quantities(spark, data_dir).agg(mean_quantity)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per day of the month."""
    return marts.daily_orders(derive_fact(spark, data_dir))


def daily_orders_beside_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's order count with the mean across all days."""
    daily_counts = daily_orders(spark, data_dir)
    mean_orders = F.avg("total_orders_per_day").alias("avg_total_orders_per_day")
    return attach_scalar(daily_counts, daily_counts.agg(mean_orders))


def best_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales line with the highest total for each product."""
    return marts.get_top_line_per_product(derive_fact(spark, data_dir))


def ten_best_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by highest line total, including any missing from the catalog."""
    sort_order = [F.desc_nulls_last("line_total_usd"), "product_key"]
    return best_lines(spark, data_dir).orderBy(*sort_order).limit(10)


def product_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (product, visitor IP) pairs."""
    return quality.extract_product_visits(_read_events(spark, data_dir))


def fact_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null values in each column of the fact table."""
    return quality.run_checks(
        "fact_sales_order", derive_fact(spark, data_dir), quality.ModelChecks()
    )


def fact_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hash keys that are duplicated in the fact table."""
    checks = quality.ModelChecks(
        unique="sales_hash_key", nullable=list(fact.FACT_COLUMNS)
    )
    return quality.run_checks("fact_sales_order", derive_fact(spark, data_dir), checks)


def published_sales_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales staging view and fact table to their layer schemas and return row counts."""
    raw_tables = build.RawTables.read(spark, data_dir)
    with Warehouse.in_scratch(spark, "staging", "core") as warehouse:
        staging_views = build.publish_staging(
            raw_tables, warehouse, models=["stg_fact_sales_order"]
        )
        fact_table = warehouse.publish("fact_sales_order", derive_fact(spark, data_dir))
    return build.count_model_rows(staging_views | {"fact_sales_order": fact_table})


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _read_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.checkouts(_read_events(spark, data_dir))


def _read_product_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.extract_product_items(_read_checkouts(spark, data_dir))
