"""Entry points that run the behaviour jobs on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.behaviour import (
    conversion,
    engagement,
    navigation,
    sessions,
    traffic,
)
from shopmill.plans.warehouse.queries import derive_products
from shopmill.sources.files import write_table
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's events into sessions and summarise each session."""
    return sessions.build_visitor_sessions(read_table(spark, data_dir, "shop_events"))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors at each stage of the view, add-to-cart and purchase funnel per product."""
    return conversion.build_product_funnel(read_table(spark, data_dir, "shop_events"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cart additions that the visitor did not purchase within 24 hours."""
    return conversion.find_abandoned_carts(read_table(spark, data_dir, "shop_events"))


def recommendation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchased product to its last recommendation click within seven days."""
    return conversion.attribute_purchases_to_recommendations(
        read_table(spark, data_dir, "shop_events")
    )


def recommendation_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation impressions, notices, clicks and rates per storefront and day."""
    return engagement.compute_recommendation_click_through(
        read_table(spark, data_dir, "shop_events")
    )


def option_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity of option values (alloy, stone, size, quality) per category."""
    events = read_table(spark, data_dir, "shop_events")
    return engagement.compute_option_popularity(
        events, derive_products(spark, data_dir)
    )


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank over the transitions between product pages."""
    return navigation.compute_product_page_rank(
        read_table(spark, data_dir, "shop_events")
    )


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session reaches a paid order from each event type."""
    return navigation.compute_checkout_probability(
        read_table(spark, data_dir, "shop_events")
    )


def burst_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses whose peak event rate is too high for a human shopper."""
    return traffic.find_burst_ips(read_table(spark, data_dir, "shop_events"))


def daily_visitor_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily HyperLogLog visitor sketches that can be merged over any date range."""
    return traffic.build_daily_visitor_sketches(
        read_table(spark, data_dir, "shop_events")
    )


def approx_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate 1-, 7- and 28-day active visitors."""
    location = f"{create_scratch_dir(spark)}/sketches"
    return traffic.estimate_active_visitors(
        write_table(daily_visitor_sketches(spark, data_dir), location)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent IP addresses, products and URLs in the event log."""
    return traffic.find_heavy_hitters(read_table(spark, data_dir, "shop_events"))
