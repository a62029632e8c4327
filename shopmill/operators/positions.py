"""Global row numbering and ranking without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.operators.columns import array_constant
from shopmill.operators.timeline import RunningAggregate, with_running_aggregates
from shopmill.sources.scratch import checkpoint

# `monotonically_increasing_id` stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number by `order` and return the result with the total row count.

    Each range partition numbers its rows locally, offset by the sizes of the preceding partitions.
    Only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offset = array_constant(
        list(accumulate(ordered_sizes, initial=1)), "long"
    )[partition_id]
    row_number = partition_offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(output_col, row_number), sum(partition_sizes.values())


def assign_shards(
    df: DataFrame, order: Sequence[str], shard_size: int
) -> tuple[DataFrame, int]:
    """Assign sorted rows to fixed-size shards and return the result with the total row count.

    Adds `shard` (1-based) and `shard_count`. The last shard may be smaller than `shard_size`.
    """
    if shard_size < 1:
        raise ValueError("A shard holds at least one row.")
    numbered_df, row_count = number_rows(df, order, "shard")
    shard_columns = {
        "shard": F.call_function(
            "div", F.col("shard") + (shard_size - 1), F.lit(shard_size)
        ),
        "shard_count": F.lit((row_count + shard_size - 1) // shard_size).cast("long"),
    }
    return numbered_df.withColumns(shard_columns), row_count


def with_rank_scores(df: DataFrame, num_quantiles: int, **metrics: Column) -> DataFrame:
    """Score each non-null metric from 1 to `num_quantiles` by the fraction of strictly lower rows.

    Unlike `ntile`, ties get the same score. Exact score thresholds are computed from a cumulative
    count over the distinct values, bucketed into slots on a logarithmic scale.
    The input is scanned three times.
    """
    metrics_df = df.select(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    histogram = metrics_df.unpivot([], list(metrics), "score", "value").groupBy(
        "score", "value"
    )
    slot = F.floor(F.signum("value") * F.log1p(F.abs("value")) * 100)
    ranked_df = with_running_aggregates(
        histogram.count(),
        ["score"],
        slot,
        ["value"],
        lower=RunningAggregate(F.sum, F.col("count")),
    )
    quantile = F.call_function(
        "div", F.col("lower") * num_quantiles, F.lit(max(df.count(), 1))
    )
    thresholds = (
        ranked_df.groupBy("score", quantile.alias("step"))
        .min("value")
        .filter("step > 0")
        .collect()
    )
    scores = {name: F.lit(1).cast("long") for name in metrics}
    for name, quantile_index, lower_bound in sorted(thresholds):
        scores[name] = F.when(
            metrics[name] >= lower_bound, quantile_index + 1
        ).otherwise(scores[name])
    return df.withColumns(scores)
