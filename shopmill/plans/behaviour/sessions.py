"""Sessionization of visitor events with a 30-minute inactivity timeout."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import CART_ADD, PAID_ORDER, PRODUCT_VIEW
from shopmill.operators.timeline import (
    RunningAggregate,
    aggregate_activity_spans,
    with_session_running_aggregates,
    with_session_start,
)
from shopmill.plans.behaviour.visits import (
    EVENT_ORDER,
    count_event_type,
    deduplicate_events,
    filter_visitor_events,
)

SESSION_GAP = timedelta(minutes=30)

_COUNTED_TYPES = {
    "product_views": PRODUCT_VIEW,
    "cart_adds": CART_ADD,
    "checkouts": PAID_ORDER,
}
SESSION_COUNT_COLUMNS = ("event_count", *_COUNTED_TYPES)


def get_session_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated visitor events with their id, IP, timestamp, type and `columns`."""
    return deduplicate_events(
        filter_visitor_events(events), "ip", "time_stamp", "collection", *columns
    )


def aggregate_event_spans(distinct_events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate events into short activity spans with their `SESSION_COUNT_COLUMNS`."""
    type_counts = [
        count_event_type(event_type).alias(name)
        for name, event_type in _COUNTED_TYPES.items()
    ]
    event_count = F.count("*").alias("event_count")
    return aggregate_activity_spans(
        distinct_events,
        ["ip"],
        "time_stamp",
        SESSION_GAP,
        event_count,
        *type_counts,
        *aggregates,
    )


def sessionize_spans(spans: DataFrame) -> DataFrame:
    """Assign each span to a session by adding a `session_start` column."""
    return with_session_start(spans, ["ip"], SESSION_GAP)


def aggregate_sessions(sessionized_spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate sessionized spans into one row per session."""
    return sessionized_spans.groupBy("ip", "session_start").agg(
        F.max("span_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in SESSION_COUNT_COLUMNS),
        *aggregates,
    )


def build_visitor_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its event counts and its entry and exit event types."""
    event_struct = F.struct(*EVENT_ORDER, "collection")
    spans = aggregate_event_spans(
        get_session_events(events),
        F.min(event_struct).alias("first"),
        F.max(event_struct).alias("last"),
    )
    return aggregate_sessions(
        sessionize_spans(spans),
        F.min("first")["collection"].alias("entry_type"),
        F.max("last")["collection"].alias("exit_type"),
    )


def with_session_measures(
    distinct_events: DataFrame,
    log: DataFrame | None = None,
    **measures: RunningAggregate
) -> DataFrame:
    """Add `session_start` and running aggregates over the preceding events in the same session.

    If the events are a subset of an event log, pass it as `log` so that session boundaries are
    derived from the full log.
    """
    activity = None if log is None else filter_visitor_events(log)
    return with_session_running_aggregates(
        distinct_events, ["ip"], EVENT_ORDER, SESSION_GAP, activity, **measures
    )


def last_non_null(column: str) -> RunningAggregate:
    """Return a running aggregate whose `value` field is the last non-null value of `column`."""
    event_struct = F.struct(*EVENT_ORDER, F.col(column).alias("value"))
    return RunningAggregate(F.max, F.when(F.isnotnull(column), event_struct))
