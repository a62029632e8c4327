"""Predict a session's purchase propensity from its first three events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER
from shopmill.functions.dates import utc_literal
from shopmill.functions.text import trim_to_null
from shopmill.operators.learning import area_under_roc, with_probability
from shopmill.operators.timeline import RunningAggregate
from shopmill.plans.behaviour.sessions import with_session_measures, get_session_events
from shopmill.plans.predictions import Prediction
from shopmill.sources.scratch import materialise

INITIAL_EVENT_COUNT = 3


def build_session_features(events: DataFrame) -> DataFrame:
    """Build the feature `tokens` and the `purchased` label for each eligible session.

    A session is eligible if it has at least three events and no paid order among the first three.
    `tokens` encode only those events: their types, the number of distinct products and whether
    the visitor was signed in.
    """
    session_events = get_session_events(
        events,
        trim_to_null("product_id").alias("product"),
        trim_to_null("user_id_db").isNotNull().alias("signed_in"),
    )
    indexed_events = with_session_measures(
        session_events, earlier=RunningAggregate(F.sum, F.lit(1))
    )
    position = F.zeroifnull("earlier")
    event_struct = F.struct(
        position.alias("position"), "collection", "product", "signed_in"
    )
    sessions = indexed_events.groupBy("ip", "session_start").agg(
        F.max("time_stamp").alias("session_end"),
        F.min(F.when(F.col("collection") == PAID_ORDER, position)).alias("first_order"),
        F.sort_array(
            F.collect_list(F.when(position < INITIAL_EVENT_COUNT, event_struct))
        ).alias("opening"),
    )
    products = F.array_distinct(F.array_compact("opening.product"))
    tokens = F.concat(
        F.transform(
            "opening.collection",
            lambda event_type, i: F.format_string("type%d=%s", i, event_type),
        ),
        F.array(
            F.format_string("products=%d", F.size(products)),
            F.format_string("signed_in=%s", F.array_max("opening.signed_in")),
        ),
    )
    eligible_sessions = sessions.filter(
        F.size("opening") == INITIAL_EVENT_COUNT
    ).filter(F.isnull("first_order") | (F.col("first_order") >= INITIAL_EVENT_COUNT))
    purchased = F.isnotnull("first_order").alias("purchased")
    return eligible_sessions.select(
        "ip", "session_start", "session_end", purchased, tokens.alias("tokens")
    )


def predict_purchases(events: DataFrame, cutoff: datetime) -> Prediction:
    """Train on sessions that end before `cutoff` and score those that start at or after it."""
    sessions = materialise(build_session_features(events))
    train_sessions = sessions.filter(F.col("session_end") < utc_literal(cutoff))
    scored = with_probability(
        sessions.filter(F.col("session_start") >= utc_literal(cutoff)),
        train_sessions.withColumnRenamed("purchased", "label"),
        "purchase_probability",
        buckets=2**14,
        shrinkage=2.0,
    ).select("ip", "session_start", "purchased", "purchase_probability")
    roc_auc = area_under_roc(scored, "purchased", "purchase_probability")
    return Prediction(scored, {"roc_auc": roc_auc})
