"""Traffic metrics: burst detection, active visitors and heavy hitters."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.event_types import PAID_ORDER
from shopmill.functions.dates import time_bucket
from shopmill.functions.numbers import as_integer
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import first_per_key
from shopmill.operators.timeline import compute_trailing_counts
from shopmill.plans.behaviour.sessions import get_session_events
from shopmill.plans.behaviour.visits import count_event_type, filter_visitor_events
from shopmill.sources.scratch import materialise

BURST_WINDOW = timedelta(seconds=60)
MIN_BURST_EVENTS = 20

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14
ACTIVITY_PERIODS = (1, 7, 28)

HEAVY_HITTER_FIELDS = ("ip", "product_id", "current_url")
HEAVY_HITTER_MIN_SHARE = 0.0045
# With this many counters, the estimation error is at most 0.03% of the row count.
HEAVY_HITTER_COUNTERS = 10_000
_MERGE_GROUPS = 512


def find_burst_ips(
    events: DataFrame,
    window_size: timedelta = BURST_WINDOW,
    min_events: int = MIN_BURST_EVENTS,
) -> DataFrame:
    """Find IP addresses with at least `min_events` events in any sliding window of `window_size`.

    A burst overlaps at most two time buckets of that size, so one contains at least half of its
    events. This cheap prefilter excludes nearly all visitors before the exact count.
    """
    bucket_counts = (
        filter_visitor_events(events)
        .groupBy("ip", time_bucket(F.col("time_stamp"), window_size))
        .count()
    )
    candidate_ips = materialise(
        bucket_counts.filter(F.col("count") * 2 >= min_events).select("ip").distinct()
    )
    candidate_events = get_session_events(
        lookup_join(events, candidate_ips, ["ip"], "left_semi"), "user_id_db"
    )
    trailing_counts = compute_trailing_counts(
        candidate_events, ["ip"], "time_stamp", window_size
    ).select(
        "ip",
        F.col("trailing_count").alias("peak_events"),
        F.col("time_stamp").alias("peak_at"),
    )
    peaks = first_per_key(
        trailing_counts.filter(F.col("peak_events") >= min_events),
        ["ip"],
        [-F.col("peak_events"), "peak_at"],
    )
    totals = candidate_events.groupBy("ip").agg(
        F.count("*").alias("event_count"),
        count_event_type(PAID_ORDER).alias("checkouts"),
        F.count_distinct(as_integer("user_id_db")).alias("accounts"),
    )
    return peaks.join(totals, "ip")


def build_daily_visitor_sketches(events: DataFrame) -> DataFrame:
    """Return each day's row count and a mergeable HyperLogLog sketch of its visitors."""
    return (
        filter_visitor_events(events)
        .groupBy(F.to_date("time_stamp").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("ip", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_visitors(
    sketches: DataFrame, periods: Sequence[int] = ACTIVITY_PERIODS
) -> DataFrame:
    """Estimate distinct visitors over the trailing `periods` (in days) for each day with events."""
    age_days = F.col("age")
    exploded_sketches = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    )
    daily_estimates = exploded_sketches.groupBy(
        F.date_add("event_date", age_days).alias("event_date")
    ).agg(
        F.max(F.when(age_days == 0, F.col("row_count"))).alias("row_count"),
        *(
            _estimate_visitors_where(age_days < period).alias(f"visitors_{period}d")
            for period in periods
        ),
    )
    return daily_estimates.filter(F.isnotnull("row_count"))


def estimate_visitors_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge the sketches in an inclusive date range into a one-row distinct visitor estimate."""
    in_range = F.col("event_date").between(start_date, end_date)
    return sketches.agg(_estimate_visitors_where(in_range).alias("visitors"))


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = HEAVY_HITTER_FIELDS,
    min_share: float = HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find values estimated to account for at least `min_share` of their field's non-empty rows.

    Each task builds a fixed-size frequent-items sketch per field. The sketches are merged in two
    stages so that no single task has to merge a sketch from every input partition.
    """
    values = events.unpivot([], list(fields), "field", "value").filter("value != ''")
    partial_sketches = (
        values.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("field", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {HEAVY_HITTER_COUNTERS})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("field").agg(
        F.expr(f"approx_top_k_combine(sketch, {HEAVY_HITTER_COUNTERS})").alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.expr(f"approx_top_k_estimate(sketch, {HEAVY_HITTER_COUNTERS})")
    estimates = merged_sketches.select(
        "field",
        F.inline(top_items).alias("field_value", "estimated_rows"),
        "total_rows",
    )
    return estimates.filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def _estimate_visitors_where(condition: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("sketch"))))
