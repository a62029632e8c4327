"""Graph analysis of the transitions between consecutive events in a session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER, PRODUCT_VIEW
from shopmill.operators.fixed_point import page_rank, solve_fixed_point
from shopmill.operators.joins import lookup_join
from shopmill.operators.timeline import RunningAggregate
from shopmill.plans.behaviour.sessions import (
    with_session_measures,
    last_non_null,
    get_session_events,
)
from shopmill.plans.behaviour.visits import filter_product_actions
from shopmill.sources.scratch import materialise

DAMPING = 0.85


def count_product_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions from each `source` product page to a different `target`."""
    views = get_session_events(
        filter_product_actions(events, PRODUCT_VIEW), "product_key"
    )
    views_with_previous = with_session_measures(
        views, log=events, previous=last_non_null("product_key")
    )
    transitions = views_with_previous.selectExpr(
        "previous.value AS source", "product_key AS target"
    )
    transitions = transitions.filter("source != target")
    return transitions.groupBy("source", "target").agg(F.count("*").alias("moves"))


def compute_product_page_rank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each product's PageRank and its inbound and outbound transition counts."""
    edges = materialise(count_product_transitions(events)).withColumnRenamed(
        "moves", "weight"
    )
    return page_rank(edges, damping).toDF(
        "product_key", "moves_in", "moves_out", "score"
    )


def compute_checkout_probability(events: DataFrame) -> DataFrame:
    """Compute the probability that a session reaches a paid order from each event type.

    Sessions are truncated after their first paid order and modelled as a Markov chain over event
    types. Every event before the cutoff contributes one transition: to the next event or an exit.
    """
    session_events = with_session_measures(
        get_session_events(events),
        previous=last_non_null("collection"),
        paid=RunningAggregate(F.max, F.when(F.col("collection") == PAID_ORDER, True)),
    )
    transitions = materialise(
        session_events.filter("collection IS NOT NULL AND paid IS NULL")
        .groupBy(
            F.col("previous.value").alias("origin"),
            F.col("collection").alias("destination"),
        )
        .count()
    )
    count = F.col("count")
    is_paid_order = F.col("destination") == PAID_ORDER
    outbound_counts = transitions.groupBy(F.col("origin").alias("node")).agg(
        F.sum(count).alias("onward"),
        F.sum(F.when(is_paid_order, count)).alias("orders"),
    )
    by_destination = transitions.filter(~is_paid_order).groupBy(
        F.col("destination").alias("node")
    )
    states = (
        by_destination.agg(F.sum(count).alias("move_count"))
        .join(outbound_counts, "node", "left")
        .fillna(0)
    )
    states = materialise(
        states.withColumn("base", F.col("orders") / F.col("move_count"))
    )
    # Reverse the edges: checkout probability propagates from each event type to its predecessors.
    origins = states.withColumnRenamed("node", "origin")
    edges = lookup_join(
        transitions.filter(~is_paid_order), origins, ["origin"], "inner"
    ).selectExpr(
        "destination AS source", "origin AS target", "count / move_count AS weight"
    )
    return states.join(solve_fixed_point(states, edges), "node").select(
        F.col("node").alias("event_type"),
        "move_count",
        (F.col("move_count") - F.col("onward")).alias("exit_count"),
        F.least("value", F.lit(1.0)).alias("checkout_probability"),
    )
