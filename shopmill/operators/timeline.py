"""Skew-resistant time series operators: running aggregates, as-of joins and sessionisation.

A window partitioned only by key would send all rows of a hot key, such as a gateway IP, to one
task. These operators partition by key and slot (a short time bucket) instead. Each slot is reduced
to one summary row, a per-key window runs over the summaries only, and the resulting carryover is
prepended to each slot. Summaries per key are roughly bounded by the number of slots in the time
range. If a burst puts millions of rows in one slot, it is split into chunks that act as slots.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopmill.functions.dates import epoch_micros, to_micros, bucket_index, time_bucket
from shopmill.operators.pieces import with_chunk_id

SLOT_WIDTH = timedelta(hours=1)

_SLOT_KEYS = ("_slot", "_piece")


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows. The function must be re-aggregatable: max, min or sum."""

    aggregate: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each aggregate over the key's strictly preceding rows, or null if there are none.

    `slot` must be non-decreasing along `order`.
    """
    slotted_df = _with_slots_and_measures(rows, keys, slot, order, aggregates)
    summaries_df = slotted_df.groupBy(*keys, *_SLOT_KEYS).agg(
        *_build_aggregate_columns(aggregates)
    )
    return _accumulate_with_carryover(
        slotted_df,
        _compute_slot_carryover(summaries_df, keys, aggregates),
        keys,
        order,
        aggregates,
    )


def with_session_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    gap: timedelta,
    activity_df: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `session_start` and each aggregate over the strictly preceding rows of the session.

    The first column of `order` is the timestamp. Inactivity longer than `gap` starts a new session.
    Rows in `activity_df` also start and extend sessions, but are neither aggregated nor returned.
    They may duplicate each other or `rows`; only their min and max timestamp per slot are shuffled.
    """
    time_col = order[0]
    slotted_df = _with_slots_and_measures(
        rows, keys, time_bucket(F.col(time_col), gap), order, aggregates
    )
    spans_df = slotted_df.groupBy(*keys, *_SLOT_KEYS).agg(
        *_span_bounds(time_col), *_build_aggregate_columns(aggregates)
    )
    if activity_df is not None:
        activity_spans_df = aggregate_activity_spans(activity_df, keys, time_col, gap)
        spans_df = spans_df.unionByName(activity_spans_df, allowMissingColumns=True)
    input_spans_df = with_session_start(spans_df, keys, gap).filter(
        F.isnotnull("_piece")
    )
    carryover_df = _compute_slot_carryover(
        input_spans_df, [*keys, "session_start"], aggregates
    )
    aggregates = {
        **aggregates,
        "session_start": RunningAggregate(F.max, F.col("session_start")),
    }
    return _accumulate_with_carryover(
        slotted_df, carryover_df.drop("span_start", "span_end"), keys, order, aggregates
    )


def aggregate_activity_spans(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows to `span_start` and `span_end` per key and slot of width `gap`.

    Inactivity within a slot cannot exceed `gap`, so a span never crosses a session boundary.
    """
    grouped_by_slot = rows.groupBy(
        *keys, time_bucket(F.col(time_col), gap).alias("_slot")
    )
    return grouped_by_slot.agg(*_span_bounds(time_col), *aggregates).drop("_slot")


def with_session_start(
    spans_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Sessionise spans, which may overlap, and add each span's `session_start`."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    idle_time = F.col("span_start") - F.max("span_end").over(
        _preceding_rows_frame(window)
    )
    new_session_start = F.when(
        F.coalesce(idle_time > F.lit(gap), F.lit(True)), F.col("span_start")
    )
    session_starts_df = spans_df.withColumn("session_start", new_session_start)
    return session_starts_df.withColumn(
        "session_start", F.max("session_start").over(window)
    )


def as_of_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    forward: bool = False,
) -> DataFrame:
    """Add the key's latest `right_df` row at or before each row's timestamp, as the struct `match`.

    With `forward`, match the earliest row at or after it. Ties go to the right row whose other
    columns are greatest. The cost is linear: the sides are unioned and sorted, never paired.
    `order` names the timestamp column of both sides, followed by any tiebreakers for `rows`.
    """
    time_col, *tiebreakers = order
    sort_key = (
        -epoch_micros(F.col(time_col)) if forward else epoch_micros(F.col(time_col))
    )
    value_cols = [name for name in right_df.columns if name not in keys]
    candidates_df = right_df.withColumn("_position", sort_key).select(
        *keys, "_position", F.struct("_position", *value_cols).alias("_offer")
    )
    combined_df = rows.withColumn("_position", sort_key).unionByName(
        candidates_df, allowMissingColumns=True
    )
    is_left_row = F.isnull("_offer")
    matched_df = with_running_aggregates(
        combined_df,
        keys,
        bucket_index(F.col("_position"), to_micros(SLOT_WIDTH)),
        ["_position", is_left_row, "_offer", *tiebreakers],
        match=RunningAggregate(F.max, F.col("_offer")),
    )
    return matched_df.filter(is_left_row).select(
        *rows.columns, F.col("match").dropFields("_position").alias("match")
    )


def compute_trailing_counts(
    rows: DataFrame, keys: Sequence[str], time_col: str, lookback: timedelta
) -> DataFrame:
    """Count the rows in (t - lookback, t] as `trailing_count`, per key and distinct timestamp t.

    Rows are added to a running sum at their timestamp and subtracted `lookback` later. This is
    linear, whereas Spark would recompute a sliding window frame for every row.
    """
    transitions = F.expr(
        f"inline(array((0L, true), ({to_micros(lookback)}L, false))) AS (_delay, _enters)"
    )
    deltas_df = rows.groupBy(*keys, time_col).count().select("*", transitions)
    running_counts_df = with_running_aggregates(
        deltas_df.withColumn(
            "_position", epoch_micros(F.col(time_col)) + F.col("_delay")
        ),
        keys,
        bucket_index(F.col("_position"), to_micros(SLOT_WIDTH)),
        ["_position", "_enters"],
        _present=RunningAggregate(F.sum, F.expr("if(_enters, count, -count)")),
    )
    trailing_count = F.zeroifnull("_present") + F.col("count")
    return running_counts_df.filter("_enters").select(
        *keys, time_col, trailing_count.alias("trailing_count")
    )


def _with_slots_and_measures(
    rows: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    chunked_df = with_chunk_id(
        rows.withColumn("_slot", slot), [*keys, "_slot"], order, "_piece"
    )
    return chunked_df.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )


def _build_aggregate_columns(aggregates: dict[str, RunningAggregate]) -> list[Column]:
    return [spec.aggregate(name).alias(name) for name, spec in aggregates.items()]


def _span_bounds(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end")]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_preceding_rows(
    rows: DataFrame, window: WindowSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    frame = _preceding_rows_frame(window)
    return rows.withColumns(
        {name: spec.aggregate(name).over(frame) for name, spec in aggregates.items()}
    )


def _compute_slot_carryover(
    summaries_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return _aggregate_preceding_rows(
        summaries_df, Window.partitionBy(*keys).orderBy(*_SLOT_KEYS), aggregates
    )


def _accumulate_with_carryover(
    slotted_df: DataFrame,
    carryover_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    seed_rows_df = carryover_df.dropna(how="all", subset=list(aggregates)).withColumn(
        "_is_row", F.lit(False)
    )
    combined_df = slotted_df.withColumn("_is_row", F.lit(True)).unionByName(
        seed_rows_df, allowMissingColumns=True
    )
    slot_window = Window.partitionBy(*keys, *_SLOT_KEYS).orderBy("_is_row", *order)
    return (
        _aggregate_preceding_rows(combined_df, slot_window, aggregates)
        .filter("_is_row")
        .drop("_slot", "_is_row")
    )
