"""Joins that handle data skew.

These joins use no broadcast hints: Spark broadcasts a side when its estimated or measured size
is under the session's threshold, and shuffles otherwise.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.operators.columns import array_constant
from shopmill.session import get_shuffle_partitions

TILE_ROWS = 2_000
MAX_INLINE_VALUES = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed partition only if both sides were shuffled for
    that join alone; a side already grouped by the join key silently disables this. Null-safe
    equality against non-null keys is equivalent to `=` but forces dedicated shuffles, so skewed
    partitions are always split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_, (F.equal_null(*names) for names in key_aliases.items())
    )
    right = lookup_df.filter(
        reduce(operator.and_, map(F.isnotnull, keys))
    ).withColumnsRenamed(key_aliases)
    return df.join(right, join_condition, how).drop(*key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames, salting the join keys to handle skew on both sides.

    Matches for a hot key are split into tiles of about `tile_rows` by `tile_rows` rows, which are
    distributed across tasks. Other keys use a single tile and are not replicated. Both inputs are
    read twice.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    tile_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_left") / tile_rows).alias("_down"),
        F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_across"),
    )
    hot_keys = tile_counts.filter("_down * _across > 1")

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = lookup_join(df, hot_keys, keys).fillna(1, [salt_col, replica_col])
        salted = with_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), salt_col)
        )
        return salted.withColumn(replica_col, _explode_range(F.col(replica_col)))

    salted_keys = [*keys, "_down", "_across"]
    # An explicit partition count stops AQE from coalescing small inputs that have a large output.
    salted_left = add_salt(left, "_down", "_across").repartition(
        get_shuffle_partitions(left.sparkSession), *salted_keys
    )
    return salted_left.join(add_salt(right, "_across", "_down"), salted_keys).drop(
        "_down", "_across"
    )


def cross_join_values(
    df: DataFrame, values_df: DataFrame, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Cross join `df` with a single-column DataFrame, e.g. to pair each product with every shop.

    Up to `max_inline` values are exploded from an array literal without a shuffle. Larger inputs
    are hashed into buckets of about that size, and each row of `df` is replicated to every bucket.
    """
    (field,) = values_df.schema
    values = [value for (value,) in values_df.take(max_inline + 1)]
    if len(values) <= max_inline:
        array_literal = array_constant(values, field.dataType.simpleString())
        return df.withColumn(field.name, F.explode(array_literal))
    num_buckets = F.lit(values_df.count() // max_inline + 1)
    bucketed = values_df.withColumn(
        "_block", F.pmod(F.xxhash64(field.name), num_buckets)
    )
    replicated = df.withColumn("_block", _explode_range(num_buckets))
    return lookup_join(replicated, bucketed, ["_block"], "inner").drop("_block")


def _explode_range(limit: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), limit - 1))
