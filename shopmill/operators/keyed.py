"""Per-key row selection and deduplication. All operators reduce map-side to avoid hot-key skew."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STREAM_SALT_BUCKETS = 64


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any aggregates over the key's rows."""
    return _select_row_per_key(F.min_by, rows, keys, order, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any aggregates over the key's rows."""
    return _select_row_per_key(F.max_by, rows, keys, order, aggregates)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark pushes limits of up to 1,000 down to each map task, before the shuffle.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def deduplicate_rows(rows: DataFrame, mostly_unique: bool = False) -> DataFrame:
    """Drop duplicate rows from a batch or streaming DataFrame.

    Batch `distinct` aggregates map-side, but streaming `distinct` sends all duplicates of a row to
    one task, so streams are first deduplicated within salted groups.

    Salting would shuffle and store mostly unique data twice. Set `mostly_unique` to deduplicate
    within each Arrow batch first instead. This does not support nested columns.
    """
    if rows.isStreaming and mostly_unique:
        rows = _deduplicate_within_batches(rows)
    elif rows.isStreaming:
        salted_df = rows.withColumn(
            "_salt", F.spark_partition_id() % _STREAM_SALT_BUCKETS
        )
        rows = salted_df.distinct().drop("_salt")
    return rows.distinct()


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def drop_conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once."""
    counted_df = first_per_key(rows, keys, [F.lit(0)], _rows=F.count("*"))
    return counted_df.filter("_rows = 1").drop("_rows")


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch in bounded memory, without a shuffle or streaming state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _select_row_per_key(
    select_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    selected_df = rows.groupBy(*keys).agg(
        select_fn(non_key_struct, F.struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return selected_df.select(*keys, "_row.*", *aggregates)
