"""Sales report jobs that read a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.sales import orders, reports
from shopmill.plans.warehouse.queries import (
    derive_fact,
    derive_locations,
    derive_products,
    read_fact_inputs,
)
from shopmill.sources.tables import read_table


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales per calendar day, with a seven-day moving average and a running total."""
    return reports.build_sales_calendar(derive_fact(spark, data_dir))


def revenue_by_place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders and buyers by city, region, country and overall."""
    return reports.build_location_rollup(
        derive_fact(spark, data_dir), derive_locations(spark, data_dir)
    )


def revenue_by_product_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by month, product category and gender, with all subtotals."""
    return reports.build_product_cube(
        derive_fact(spark, data_dir), derive_products(spark, data_dir)
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten products with the highest revenue in each buyer country."""
    locations = derive_locations(spark, data_dir)
    products = derive_products(spark, data_dir)
    return reports.get_top_products_by_country(
        derive_fact(spark, data_dir), locations, products
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and currency."""
    return reports.estimate_order_value_quantiles(derive_fact(spark, data_dir))


def corrected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales lines that correct the standard fact table's known inaccuracies."""
    return orders.build_corrected_sales_lines(*read_fact_inputs(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products most often bought with each product."""
    return orders.find_products_bought_together(
        read_table(spark, data_dir, "shop_events")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of two to four products that are often bought together."""
    return orders.frequent_product_sets(read_table(spark, data_dir, "shop_events"))
