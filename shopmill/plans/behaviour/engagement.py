"""Engagement metrics: recommendation click-through rates and product option popularity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill import event_types
from shopmill.functions.numbers import as_integer
from shopmill.functions.text import ascii_lower, trim_to_null, non_empty, or_unknown
from shopmill.functions.urls import DEFAULT_BRAND
from shopmill.operators.joins import lookup_join
from shopmill.plans.behaviour.visits import count_event_type, deduplicate_events
from shopmill.plans.discovery.hosts import filter_storefront_events
from shopmill.sources.scratch import materialise

_RECOMMENDATION_STAGES = {
    "shown": event_types.RECOMMENDATION_SHOWN,
    "noticed": event_types.RECOMMENDATION_NOTICED,
    "clicked": event_types.RECOMMENDATION_CLICKED,
}
_OPTION_EVENTS = (event_types.OPTION_SELECTED, event_types.QUALITY_SELECTED)


def compute_recommendation_click_through(
    events: DataFrame, brand: str = DEFAULT_BRAND
) -> DataFrame:
    """Compute recommendation impressions, notices, clicks and rates per storefront and day."""
    recommendation_events = events.filter(
        F.col("collection").isin(*_RECOMMENDATION_STAGES.values())
        & F.isnotnull("time_stamp")
    )
    event_date = F.to_date("time_stamp").alias("event_date")
    counts = (
        deduplicate_events(
            filter_storefront_events(recommendation_events, brand),
            "storefront",
            event_date,
            "collection",
        )
        .groupBy("storefront", "event_date")
        .agg(
            *(
                count_event_type(event_type).alias(stage)
                for stage, event_type in _RECOMMENDATION_STAGES.items()
            )
        )
    )
    return counts.select(
        "*",
        F.try_divide("noticed", "shown").alias("notice_rate"),
        F.try_divide("clicked", "shown").alias("click_rate"),
    )


def compute_option_popularity(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each option value's selection count, share and distinct visitors per category."""
    option_events = deduplicate_events(
        events.filter(F.col("collection").isin(*_OPTION_EVENTS)),
        non_empty("ip").alias("ip"),
        as_integer("product_id").alias("product_key"),
        "option",
    )
    categories = products.groupBy("product_key").agg(
        F.min("category_name").alias("category_name")
    )
    label_columns = ["option_label", "value_label"]
    grouped_choices = (
        lookup_join(option_events, categories, ["product_key"])
        .select(
            or_unknown("category_name").alias("category_name"), "ip", F.inline("option")
        )
        .withColumns({column: trim_to_null(column) for column in label_columns})
        .dropna(subset=label_columns)
        .groupBy(
            "category_name",
            *(ascii_lower(column).alias(column) for column in label_columns)
        )
    )
    value_counts = materialise(
        grouped_choices.agg(
            F.count("*").alias("choices"), F.count_distinct("ip").alias("visitors")
        )
    )
    # Options such as engravings have unbounded cardinality, so join totals instead of using a window.
    option_keys = ["category_name", "option_label"]
    with_totals = lookup_join(
        value_counts,
        value_counts.groupBy(*option_keys).agg(F.sum("choices").alias("total")),
        option_keys,
    )
    return with_totals.withColumn(
        "choice_share", F.col("choices") / F.col("total")
    ).drop("total")
