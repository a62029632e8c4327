"""Conversion analytics: product funnels, cart abandonment and recommendation attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import (
    CART_ADD,
    PAID_ORDER,
    PRODUCT_VIEW,
    RECOMMENDATION_CLICKED,
)
from shopmill.functions.dates import seconds_between
from shopmill.functions.numbers import sum_or_zero
from shopmill.operators.joins import lookup_join
from shopmill.operators.timeline import as_of_join
from shopmill.plans.behaviour.visits import (
    EVENT_ORDER,
    deduplicate_events,
    filter_product_actions,
    explode_purchases,
    filter_visitor_events,
)
from shopmill.plans.warehouse.fact import checkouts, extract_product_items

ABANDONED_AFTER = timedelta(hours=24)
ATTRIBUTION_WINDOW = timedelta(days=7)

VISITOR_PRODUCT_KEYS = ("ip", "product_key")


def build_product_funnel(events_df: DataFrame) -> DataFrame:
    """Count the visitors who viewed each product, then added it to the cart, then purchased it.

    A visitor converts if any cart add falls between their first view and last purchase. Checking
    the last add is nearly always enough; earlier ones are checked only if it follows that purchase.
    """
    visitor_events_df = filter_visitor_events(events_df)
    visitor_products_df = (
        filter_product_actions(visitor_events_df, PRODUCT_VIEW, CART_ADD)
        .unionByName(explode_purchases(visitor_events_df))
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(
            F.min(_timestamp_if_type(PRODUCT_VIEW)).alias("first_view"),
            F.max(_timestamp_if_type(CART_ADD)).alias("last_addition"),
            F.max(_timestamp_if_type(PAID_ORDER)).alias("last_purchase"),
        )
        .filter(F.isnotnull("first_view"))
    )
    stage_flags_df = visitor_products_df.selectExpr(
        "product_key",
        "true AS viewed",
        "last_addition >= first_view AS added",
        "last_addition BETWEEN first_view AND last_purchase AS bought",
    )
    added_after_purchase_df = visitor_products_df.filter(
        "last_addition > last_purchase"
    )
    earlier_conversions_df = (
        lookup_join(
            filter_product_actions(visitor_events_df, CART_ADD),
            added_after_purchase_df,
            VISITOR_PRODUCT_KEYS,
            "inner",
        )
        .filter("time_stamp BETWEEN first_view AND last_purchase")
        .select(*VISITOR_PRODUCT_KEYS)
        .distinct()
        .selectExpr("product_key", "false", "false", "true")
    )
    stages = {"viewers": "viewed", "adders": "added", "buyers": "bought"}
    funnel = stage_flags_df.union(earlier_conversions_df).groupBy("product_key")
    funnel = funnel.agg(
        *(F.count_if(flag_col).alias(name) for name, flag_col in stages.items())
    )
    return funnel.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def find_abandoned_carts(
    events_df: DataFrame, timeout: timedelta = ABANDONED_AFTER
) -> DataFrame:
    """Return the cart adds whose product the visitor did not purchase within `timeout`."""
    visitor_events_df = filter_visitor_events(events_df)
    cart_adds_df = deduplicate_events(
        filter_product_actions(visitor_events_df, CART_ADD),
        *VISITOR_PRODUCT_KEYS,
        "time_stamp",
    )
    purchases_df = (
        explode_purchases(visitor_events_df)
        .select(*VISITOR_PRODUCT_KEYS, "time_stamp")
        .distinct()
    )
    joined_df = as_of_join(
        cart_adds_df, purchases_df, VISITOR_PRODUCT_KEYS, EVENT_ORDER, forward=True
    ).select(
        F.col("_id").alias("event_id"),
        *VISITOR_PRODUCT_KEYS,
        F.col("time_stamp").alias("added_at"),
        F.col("match.time_stamp").alias("next_purchase_at"),
    )
    time_to_purchase = F.col("next_purchase_at") - F.col("added_at")
    return joined_df.filter(
        time_to_purchase.isNull() | (time_to_purchase > F.lit(timeout))
    )


def attribute_purchases_to_recommendations(
    events_df: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each purchased product to the visitor's last recommendation click on it.

    The click columns are null if there was no click within `lookback`.
    """
    visitor_events_df = filter_visitor_events(events_df)
    purchases_df = (
        extract_product_items(
            deduplicate_events(
                checkouts(visitor_events_df), "ip", "time_stamp", "cart_products"
            )
        )
        .groupBy("_id", *VISITOR_PRODUCT_KEYS, "time_stamp")
        .agg(sum_or_zero("amount").alias("quantity"))
    )
    clicks_df = filter_product_actions(visitor_events_df, RECOMMENDATION_CLICKED)
    clicks_df = deduplicate_events(
        clicks_df, *VISITOR_PRODUCT_KEYS, "time_stamp", "viewing_product_id"
    )
    clicked_at = F.col("match.time_stamp")
    purchased_at = F.col("time_stamp")
    attributed_click = F.when(
        purchased_at - clicked_at <= F.lit(lookback), F.col("match")
    )
    return as_of_join(
        purchases_df, clicks_df, VISITOR_PRODUCT_KEYS, EVENT_ORDER
    ).select(
        F.col("_id").alias("event_id"),
        "product_key",
        "quantity",
        attributed_click["_id"].alias("click_id"),
        attributed_click["viewing_product_id"].alias("source_product"),
        seconds_between(attributed_click["time_stamp"], purchased_at).alias(
            "seconds_to_purchase"
        ),
    )


def _timestamp_if_type(event_type: str) -> Column:
    return F.when(F.col("collection") == event_type, F.col("time_stamp"))
