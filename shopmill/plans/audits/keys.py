"""Referential integrity checks for keys that do not match exactly one dimension row."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.operators.columns import with_placeholder_rows
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import find_duplicate_keys
from shopmill.plans.warehouse.dimensions import get_identified_events
from shopmill.sources.scratch import materialise

FOREIGN_KEYS = {
    "dim_date": "date_key",
    "dim_ip_location": "location_key",
    "dim_products": "product_key",
    "dim_user": "user_key",
}


def count_orphan_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the fact rows that match zero, one or multiple rows in each dimension.

    All keys are unioned and aggregated together, which scans the fact table once and avoids joins.
    """
    fact_keys_df = fact_df.select(
        *(F.col(FOREIGN_KEYS[name]).alias(name) for name in dimensions)
    )
    fact_keys_df = fact_keys_df.unpivot(
        [], list(dimensions), "dimension", "key"
    ).withColumn("in_fact", F.lit(True))
    dimension_key_dfs = (
        dimension_df.select(F.lit(name), FOREIGN_KEYS[name], F.lit(False))
        for name, dimension_df in dimensions.items()
    )
    key_counts_df = (
        reduce(DataFrame.union, dimension_key_dfs, fact_keys_df)
        .groupBy("dimension", "key")
        .agg(
            F.count_if("in_fact").alias("uses"),
            F.count_if(~F.col("in_fact")).alias("found"),
        )
    )
    fact_count = F.col("uses")
    match_count = F.when(F.isnotnull("key"), F.col("found"))
    return (
        with_placeholder_rows(key_counts_df, "dimension", list(dimensions))
        .groupBy("dimension")
        .agg(
            sum_or_zero(fact_count).alias("fact_rows"),
            sum_or_zero(F.when(F.isnull("key"), fact_count)).alias("null_rows"),
            sum_or_zero(F.when(match_count == 0, fact_count)).alias("orphan_rows"),
            sum_or_zero(F.when(match_count == 1, fact_count)).alias("matched_rows"),
            sum_or_zero(F.when(match_count > 1, fact_count)).alias("multiplied_rows"),
            F.count_if(match_count == 0).alias("orphan_keys"),
        )
    )


def find_conflicting_users(events_df: DataFrame) -> DataFrame:
    """Return the users dropped from the user dimension, one row per conflicting email address."""
    grouped_events = get_identified_events(events_df).groupBy(
        "user_key", "email_address"
    )
    emails_df = materialise(
        grouped_events.agg(F.count_distinct("_id").alias("event_count"))
    )
    # All guests share one key, so count addresses with groupBy rather than a window to avoid skew.
    conflicts_df = find_duplicate_keys(emails_df, ["user_key"], "address_count")
    return lookup_join(emails_df, conflicts_df, ["user_key"], "inner").select(
        "user_key", "email_address", "address_count", "event_count"
    )
