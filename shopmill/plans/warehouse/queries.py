"""Warehouse jobs that read a directory of raw tables and publish to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.plans.warehouse import build, dimensions, fact, marts, quality
from shopmill.plans.warehouse.incremental import IncrementalFact
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.sources.scratch import materialise, create_scratch_dir
from shopmill.sources.tables import read_table

# An `_id` starts with its arrival time in hex epoch seconds; this cutoff is on 4 February 2024.
SECOND_LOAD_FROM_ID = "65c00000"

_DIAGNOSTIC_COLUMNS = (
    "product_key",
    "order_key",
    "date_key",
    "ip_address",
    "line_total_usd",
    "product_name",
    "city",
    "country_short",
)


def read_fact_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the event, IP location and exchange rate tables."""
    table_names = ("shop_events", "ip_locations", "exchange_rates")
    return [read_table(spark, data_dir, name) for name in table_names]


def derive_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sales fact table from raw data without publishing it."""
    return fact.fact_sales_order(*read_fact_inputs(spark, data_dir))


def derive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the product dimension from raw data without publishing it."""
    return dimensions.dim_products(read_table(spark, data_dir, "raw_products"))


def derive_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the location dimension from raw data without publishing it."""
    return dimensions.dim_ip_location(read_table(spark, data_dir, "ip_locations"))


def derive_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date dimension from raw data without publishing it."""
    return dimensions.dim_date(read_table(spark, data_dir, "shop_events"))


def derive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the user dimension from raw data without publishing it."""
    return dimensions.dim_user(read_table(spark, data_dir, "shop_events"))


def stg_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct event dates as a staging view."""
    return _build_staging_model(spark, data_dir, "stg_date")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the distinct event dates as a dimension table."""
    return _build_staging_model(spark, data_dir, "stg_date", table="dim_date")


def stg_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid IP locations as a staging view."""
    return _build_staging_model(spark, data_dir, "stg_ip_location")


def dim_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid IP locations as a dimension table."""
    return _build_staging_model(
        spark, data_dir, "stg_ip_location", table="dim_ip_location"
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned product catalog as a staging view."""
    return _build_staging_model(spark, data_dir, "stg_products")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned product catalog as a dimension table."""
    return _build_staging_model(spark, data_dir, "stg_products", table="dim_products")


def stg_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the users that have exactly one email address as a staging view."""
    return _build_staging_model(spark, data_dir, "stg_user")


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the users that have exactly one email address as a dimension table."""
    return _build_staging_model(spark, data_dir, "stg_user", table="dim_user")


def stg_fact_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged sales lines, including duplicates from the exchange rate join."""
    return _build_staging_model(spark, data_dir, "stg_fact_sales_order")


def fact_sales_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales fact table."""
    return _publish_to_scratch(derive_fact(spark, data_dir), "fact_sales_order")


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total revenue in USD."""
    return _publish_to_scratch(
        marts.total_revenue(derive_fact(spark, data_dir)), "total_revenue"
    )


def daily_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the units sold per day of the month, with the mean across all days."""
    return _publish_to_scratch(
        marts.daily_avg_quantity(derive_fact(spark, data_dir)), "daily_avg_quantity"
    )


def daily_avg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean number of orders per day of the month."""
    return _publish_to_scratch(
        marts.daily_avg_orders(derive_fact(spark, data_dir)), "daily_avg_orders"
    )


def sales_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product gender of every sales line."""
    df = marts.sales_by_gender(
        derive_fact(spark, data_dir), derive_products(spark, data_dir)
    )
    return _publish_to_scratch(df, "sales_by_gender")


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the buyer's location for every sales line."""
    df = marts.sales_by_location(
        derive_fact(spark, data_dir), derive_locations(spark, data_dir)
    )
    return _publish_to_scratch(df, "sales_by_location")


def product_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten products, ranked by their highest line total."""
    df = marts.product_top_ten(
        derive_fact(spark, data_dir), derive_products(spark, data_dir)
    )
    return _publish_to_scratch(df, "product_top_ten")


def check_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product visits that match both the product and location dimensions."""
    events, ip_locations, _ = read_fact_inputs(spark, data_dir)
    df = quality.resolve_product_visits(
        events, ip_locations, derive_products(spark, data_dir)
    )
    return _publish_to_scratch(df, "check_join")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return their row counts."""
    raw_tables = build.RawTables.read(spark, data_dir)
    with Warehouse.in_scratch(spark) as warehouse:
        return build.count_model_rows(build.build_warehouse(raw_tables, warehouse))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and run their data quality checks."""
    with Warehouse.in_scratch(spark) as warehouse:
        build.build_warehouse(build.RawTables.read(spark, data_dir), warehouse)
        return quality.check_warehouse(warehouse).results


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, store rows that fail a check, and return them with diagnostic columns."""
    with Warehouse.in_scratch(spark) as warehouse:
        build.build_warehouse(build.RawTables.read(spark, data_dir), warehouse)
        failing_rows = quality.store_failing_rows(warehouse)
    return failing_rows.select(*quality.FAILURE_COLUMNS, *_DIAGNOSTIC_COLUMNS)


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, second_load_from_id: str = SECOND_LOAD_FROM_ID
) -> DataFrame:
    """Load the fact table in two batches and compare daily metrics before and after the second."""
    events, ip_locations, rates = read_fact_inputs(spark, data_dir)
    fact_table = IncrementalFact(spark, create_scratch_dir(spark))
    is_first_batch = F.col("_id") < second_load_from_id

    fact_table.merge("early", events.filter(is_first_batch), ip_locations, rates)
    before = materialise(
        _aggregate_daily_metrics(fact_table.read(), "before").drop("quantity_before")
    )
    fact_table.merge("late", events.filter(~is_first_batch), ip_locations, rates)
    combined = before.unionByName(
        _aggregate_daily_metrics(fact_table.read(), "after"), allowMissingColumns=True
    )

    metric_columns = (
        "lines_before",
        "lines_after",
        "quantity_after",
        "revenue_before",
        "revenue_after",
    )
    return combined.groupBy("date_key").agg(
        *(sum_or_zero(name).alias(name) for name in metric_columns)
    )


def _aggregate_daily_metrics(sales: DataFrame, suffix: str) -> DataFrame:
    return sales.groupBy("date_key").agg(
        F.count("*").alias(f"lines_{suffix}"),
        F.sum("product_quantity").alias(f"quantity_{suffix}"),
        F.sum("line_total_usd").alias(f"revenue_{suffix}"),
    )


def _publish_to_scratch(df: DataFrame, model: str) -> DataFrame:
    with Warehouse.in_scratch(df.sparkSession) as warehouse:
        return warehouse.publish(model, df)


def _build_staging_model(
    spark: SparkSession, data_dir: str, view: str, table: str | None = None
) -> DataFrame:
    raw_tables = build.RawTables.read(spark, data_dir)
    with Warehouse.in_scratch(spark) as warehouse:
        df = build.publish_staging(raw_tables, warehouse, models=[view])[view]
        return warehouse.publish(table, df) if table else df
