"""Split skewed groups into chunks that are contiguous in sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup_join
from shopmill.sources.scratch import materialise

CHUNK_ROWS_CONFIG_KEY = "spark.shopmill.pieceRows"
DEFAULT_CHUNK_ROWS = 5_000_000

# Approximate minimum on-disk size of a row with an ID and a timestamp.
_BYTES_PER_ROW = 16


def get_rows_per_chunk(spark: SparkSession) -> int:
    """Return the approximate number of rows from one group that a single task may process."""
    return int(spark.conf.get(CHUNK_ROWS_CONFIG_KEY, str(DEFAULT_CHUNK_ROWS)))


def with_chunk_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a chunk ID that is non-decreasing along `order` within each group.

    About one in every `spark.shopmill.pieceRows` rows is sampled by hash as a chunk boundary.
    Groups with multiple boundaries are split at them; all other groups get chunk ID 0. Sampling
    costs an extra scan, so it is skipped for small inputs.
    """
    rows_per_chunk = get_rows_per_chunk(df.sparkSession)
    single_chunk_df = df.withColumn(output_col, F.lit(0))
    if _estimate_size_bytes(df) < rows_per_chunk * _BYTES_PER_ROW:
        return single_chunk_df
    sort_key_df = df.withColumn("_place", F.struct(*order))
    sampled_df = sort_key_df.filter(F.xxhash64(*keys, "_place") % rows_per_chunk == 0)
    boundaries_df = sampled_df.groupBy(*keys).agg(
        F.sort_array(F.collect_set("_place")).alias("_cuts")
    )
    skewed_groups_df = materialise(boundaries_df.filter(F.size("_cuts") > 1))
    if skewed_groups_df.isEmpty():
        return single_chunk_df
    chunk_id = F.when(
        F.isnotnull("_cuts"), _bisect_right(F.col("_cuts"), F.col("_place"))
    ).otherwise(0)
    return (
        lookup_join(sort_key_df, skewed_groups_df, keys)
        .withColumn(output_col, chunk_id)
        .drop("_place", "_cuts")
    )


def _bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to `value` in an ascending array, by binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    step_sizes = F.expr("transform(sequence(24, 0), bit -> shiftleft(1, bit))")
    return F.aggregate(step_sizes, F.lit(0), advance)


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
