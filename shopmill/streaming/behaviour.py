"""Streaming analytics of visitor behaviour: traffic, sessions and conversions."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import CART_ADD
from shopmill.functions.dates import (
    hour_start,
    time_bucket,
    utc_literal,
    seconds_between,
)
from shopmill.functions.text import non_empty, or_unknown
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import deduplicate_rows
from shopmill.plans.behaviour import sessions
from shopmill.plans.behaviour.conversion import VISITOR_PRODUCT_KEYS
from shopmill.plans.behaviour.visits import (
    deduplicate_events,
    filter_product_actions,
    explode_purchases,
    filter_visitor_events,
)
from shopmill.sources.keyed_table import TOMBSTONE_COLUMN
from shopmill.sources.scratch import checkpoint
from shopmill.streaming.outputs import StreamingTable, Output

CONVERSION_WINDOW = timedelta(minutes=60)

_TRAFFIC_SCHEMA = (
    "hour_start timestamp_ntz, collection string, event_count long, visitors long"
)
_SESSION_SCHEMA = (
    "ip string, session_start timestamp_ntz, session_end timestamp_ntz, "
    + ", ".join(f"{name} long" for name in sessions.SESSION_COUNT_COLUMNS)
)


def count_hourly_traffic(events: DataFrame, output: Output) -> StreamingTable:
    """Maintain exact hourly counts of events and visitors per event type.

    Streaming does not support distinct aggregations, so each row is unpivoted into an event id and
    a visitor id, which are then deduplicated and counted.
    """
    group_keys = ["hour_start", "collection"]
    distinct_ids = deduplicate_rows(
        events.filter(F.isnotnull("time_stamp"))
        .select(
            hour_start("time_stamp").alias("hour_start"),
            or_unknown("collection").alias("collection"),
            F.col("_id").alias("event"),
            non_empty("ip").alias("visitor"),
        )
        .unpivot(group_keys, ["event", "visitor"], "kind", "mark")
        .filter(F.isnotnull("mark")),
        mostly_unique=True,
    )
    counts = distinct_ids.groupBy(*group_keys).agg(
        F.count_if(F.col("kind") == "event").alias("event_count"),
        F.count_if(F.col("kind") == "visitor").alias("visitors"),
    )
    return output.upsert(counts, _TRAFFIC_SCHEMA, group_keys)


def maintain_sessions(events: DataFrame, output: Output) -> StreamingTable:
    """Maintain sessions, including open ones. A late event can extend a session or merge two.

    Spark's session windows emit a session only once a watermark has closed it, so each batch is
    merged with the stored sessions instead.
    """
    new_events = sessions.get_session_events(events)
    return output.merge(
        new_events, _SESSION_SCHEMA, ["ip", "session_start"], _compute_session_changes
    )


def match_conversions(
    events: DataFrame,
    output: Output,
    window: timedelta = CONVERSION_WINDOW,
    salts: int = 8,
) -> StreamingTable:
    """Join cart additions to purchases of that product within `window`, appending each match once.

    The join key includes a time bucket, which spreads a hot IP address across state partitions and
    limits comparisons to events close in time. Additions are also salted and purchases replicated
    for every salt, so skew from a burst on one product is spread across `salts` partitions.
    """
    visits = filter_visitor_events(events)
    bucket = time_bucket(F.col("time_stamp"), window)
    cart_adds = deduplicate_events(
        filter_product_actions(visits, CART_ADD), *VISITOR_PRODUCT_KEYS, "time_stamp"
    ).select(
        F.col("_id").alias("add_id"),
        *VISITOR_PRODUCT_KEYS,
        F.col("time_stamp").alias("added_at"),
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.pmod(F.hash("_id"), F.lit(salts)).alias("salt"),
    )
    purchases = deduplicate_events(
        explode_purchases(visits), *VISITOR_PRODUCT_KEYS, "time_stamp"
    ).select(
        F.col("_id").alias("checkout_id"),
        *VISITOR_PRODUCT_KEYS,
        F.col("time_stamp").alias("paid_at"),
        bucket.alias("slot"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    added_at = F.col("added_at")
    paid_at = F.col("paid_at")
    matches = cart_adds.join(purchases, [*VISITOR_PRODUCT_KEYS, "slot", "salt"]).filter(
        paid_at.between(added_at, added_at + F.lit(window))
    )
    seconds_to_purchase = seconds_between(added_at, paid_at).alias(
        "seconds_to_purchase"
    )
    return output.append(
        matches.select("add_id", "checkout_id", "product_key", seconds_to_purchase)
    )


def _compute_session_changes(
    new_events: DataFrame, read_stored: Callable[..., DataFrame]
) -> DataFrame:
    """Return a batch's new and updated sessions, plus tombstones for those merged into them."""
    new_spans = checkpoint(sessions.aggregate_event_spans(new_events))
    gap = F.lit(sessions.SESSION_GAP)
    time_bounds = new_spans.groupBy("ip").agg(
        (F.min("span_start") - gap).alias("since"),
        (F.max("span_end") + gap).alias("until"),
    )
    (cutoff,) = new_spans.agg(F.min("span_start") - gap).first()

    def filter_merge_candidates(df: DataFrame) -> DataFrame:
        # `session_end` never decreases, so this cannot drop a key's latest row and keep a stale one.
        recent_df = df.filter(F.col("session_end") >= (cutoff and utc_literal(cutoff)))
        overlaps = (F.col("session_end") >= F.col("since")) & (
            F.col("session_start") <= F.col("until")
        )
        return (
            lookup_join(recent_df, time_bounds, ["ip"], "inner")
            .filter(overlaps)
            .drop("since", "until")
        )

    stored_df = read_stored(filter_merge_candidates).withColumn(
        "was_stored", F.lit(True)
    )
    stored_df = stored_df.withColumnsRenamed(
        {"session_start": "span_start", "session_end": "span_end"}
    )
    spans = sessions.sessionize_spans(
        stored_df.unionByName(new_spans, allowMissingColumns=True)
    )
    tombstones = spans.filter("was_stored AND span_start != session_start").select(
        "ip",
        F.col("span_start").alias("session_start"),
        F.col("span_end").alias("session_end"),
        F.lit(True).alias(TOMBSTONE_COLUMN),
    )
    totals = sessions.aggregate_sessions(
        spans, F.bool_or(F.isnull("was_stored")).alias("changed")
    )
    upserts = (
        totals.filter("changed")
        .drop("changed")
        .withColumn(TOMBSTONE_COLUMN, F.lit(False))
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True)
