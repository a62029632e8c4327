"""Entry points that run the audits on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.audits import corrections, keys, orders
from shopmill.plans.warehouse import queries as warehouse
from shopmill.sources.tables import read_table


def localized_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse locale-specific storefront prices, which the default fact table treats as zero."""
    return orders.compare_price_parsing(read_table(spark, data_dir, "shop_events"))


def cart_item_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every sold cart item that the fact table drops, duplicates or misprices."""
    return orders.audit_cart_items(*warehouse.read_fact_inputs(spark, data_dir))


def repeated_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders, which inflate the fact table."""
    return orders.find_duplicate_checkouts(read_table(spark, data_dir, "shop_events"))


def revenue_by_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each optional correction affects the fact's row count, quantity and revenue."""
    return corrections.revenue_by_correction(
        *warehouse.read_fact_inputs(spark, data_dir)
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each foreign key in the fact table matches exactly one dimension row."""
    dimensions = {
        "dim_date": warehouse.derive_dates(spark, data_dir),
        "dim_ip_location": warehouse.derive_locations(spark, data_dir),
        "dim_products": warehouse.derive_products(spark, data_dir),
        "dim_user": warehouse.derive_users(spark, data_dir),
    }
    return keys.count_orphan_keys(warehouse.derive_fact(spark, data_dir), dimensions)


def conflicting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users dropped from the user dimension, with their conflicting email addresses."""
    return keys.find_conflicting_users(read_table(spark, data_dir, "shop_events"))
