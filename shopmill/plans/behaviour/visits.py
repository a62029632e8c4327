"""Shared event preprocessing for the behaviour jobs. All helpers also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import as_integer
from shopmill.operators.columns import with_column_no_pushdown
from shopmill.operators.keyed import deduplicate_rows
from shopmill.plans.warehouse.fact import filter_paid_orders

# Events are ordered by timestamp, with the id as a tiebreaker.
EVENT_ORDER = ("time_stamp", "_id")


def filter_visitor_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-empty IP address and a non-null timestamp."""
    return events.filter("time_stamp IS NOT NULL AND ip != ''")


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `_id` and `columns`, dropping duplicates caused by redelivery.

    Redelivered events are identical in every column, so comparing the selected ones is enough.
    """
    return deduplicate_rows(events.select("_id", *columns))


def filter_product_actions(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types with an integer `product_id`, parsed into `product_key`."""
    matching_events = events.filter(F.col("collection").isin(*event_types))
    keyed_events = with_column_no_pushdown(
        matching_events, "product_key", as_integer("product_id")
    )
    return keyed_events.filter(F.isnotnull("product_key"))


def explode_purchases(events: DataFrame) -> DataFrame:
    """Explode each paid order into one row per distinct `product_key` in its cart."""
    product_ids = F.array_distinct(F.array_compact("cart_products.product_id"))
    return filter_paid_orders(events).withColumn("product_key", F.explode(product_ids))


def count_event_type(event_type: str) -> Column:
    """Return an aggregate expression that counts events whose type equals `event_type`."""
    return F.count_if(F.col("collection") == event_type)
