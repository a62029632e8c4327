"""Exact Jaccard similarity self-join using prefix, length and positional filtering.

Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With tokens sorted
by ascending frequency, two similar sets must share two of their prefix tokens. Joining on token
pairs rather than single tokens limits the candidates even when the vocabulary stops growing with
the data. Identical sets are deduplicated for the search and expanded back to keys in the result.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup_join, tiled_join
from shopmill.operators.keyed import find_duplicate_keys
from shopmill.sources.scratch import materialise

# Larger sets would generate too many prefix token pairs, so they are joined on single tokens.
LARGE_SET_SIZE = 32


def find_similar_pairs(
    df: DataFrame, threshold: Fraction, long_set: int = LARGE_SET_SIZE
) -> DataFrame:
    """Return every `(key, other_key, similarity)` with `key < other_key` that meets `threshold`.

    `df` must have a unique `key` and a non-empty array of distinct `tokens` in each row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sorted_tokens_df = df.select("key", F.sort_array("tokens").alias("tokens"))
    keyed_sets_df = materialise(
        sorted_tokens_df.withColumn("set_id", F.md5(F.to_json("tokens")))
    )
    sets_df = keyed_sets_df.select("set_id", "tokens").distinct()

    candidates_df = lookup_join(
        _candidates(sets_df, threshold, long_set), sets_df, ["set_id"]
    )
    candidates_df = lookup_join(
        candidates_df, _with_other_prefix(sets_df), ["other_set_id"]
    )
    intersection_size = F.size(F.array_intersect("tokens", "other_tokens"))
    union_size = F.size(F.array_union("tokens", "other_tokens"))
    similar_df = candidates_df.filter(
        _meets_ratio(intersection_size, threshold, union_size)
    ).select(
        "set_id", "other_set_id", (intersection_size / union_size).alias("similarity")
    )
    identical_df = find_duplicate_keys(keyed_sets_df, ["set_id"]).select(
        "set_id", "set_id", F.lit(1.0)
    )

    keys_df = keyed_sets_df.select("set_id", "key")
    left_matches_df = materialise(
        lookup_join(keys_df, similar_df.union(identical_df), ["set_id"], "inner")
    )
    key_pairs_df = tiled_join(
        left_matches_df, _with_other_prefix(keys_df), ["other_set_id"]
    )
    return key_pairs_df.filter("set_id != other_set_id OR key < other_key").select(
        F.least("key", "other_key").alias("key"),
        F.greatest("key", "other_key").alias("other_key"),
        "similarity",
    )


def _candidates(sets_df: DataFrame, threshold: Fraction, long_set: int) -> DataFrame:
    """Return pairs of distinct sets that share a signature and can reach the required overlap."""
    size = F.col("size")
    other_size = F.col("other_size")
    min_overlap_ratio = threshold / (1 + threshold)
    signatures_df = materialise(_build_prefix_signatures(sets_df, threshold, long_set))
    smaller_sets_df = signatures_df.filter(
        _meets_ratio(F.col("room"), 2 * min_overlap_ratio, size)
    )
    larger_sets_df = _with_other_prefix(signatures_df).withColumnRenamed(
        "other_signature", "signature"
    )
    return (
        tiled_join(smaller_sets_df, larger_sets_df, ["signature"])
        .filter("size < other_size OR (size = other_size AND set_id < other_set_id)")
        .filter(
            _meets_ratio(
                F.least("room", "other_room"), min_overlap_ratio, size + other_size
            )
        )
        .select("set_id", "other_set_id")
        .distinct()
    )


def _build_prefix_signatures(
    sets_df: DataFrame, threshold: Fraction, long_set: int
) -> DataFrame:
    """Hash each prefix token or token pair that could be the rarest shared with a similar set.

    `room` is the upper bound on the overlap in that case. The size of the smaller set determines
    whether a pair is joined on one token or two, so sets near the `long_set` limit emit both kinds
    of signature, as do sets small enough for one shared token to meet the threshold.
    """
    tokens_df = sets_df.select("set_id", F.explode("tokens").alias("token"))
    token_counts_df = lookup_join(
        tokens_df, tokens_df.groupBy("token").count(), ["token"]
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    sorted_tokens_df = token_counts_df.groupBy("set_id").agg(
        tokens_by_frequency.alias("tokens")
    )

    size = F.size("tokens")
    position = F.col("position")
    num_lead_tokens = F.when(
        _meets_ratio(F.lit(long_set), threshold, size), position
    ).otherwise(0)
    lead_tokens = F.slice("tokens", 1, num_lead_tokens)
    emit_single_token = (size > long_set) | _meets_ratio(F.lit(1), threshold, size)
    lead_tokens = F.when(
        emit_single_token, F.concat(lead_tokens, F.array(F.lit(None)))
    ).otherwise(lead_tokens)
    max_overlap = size - position + F.isnotnull("lead").cast("int")
    return (
        sorted_tokens_df.select("*", F.posexplode("tokens").alias("position", "token"))
        .filter(_meets_ratio(size - position + 1, threshold, size))
        .withColumn("lead", F.explode(lead_tokens))
        .filter(_meets_ratio(max_overlap, threshold, size))
        .select(F.xxhash64("lead", "token"), "set_id", size, max_overlap)
        .toDF("signature", "set_id", "size", "room")
    )


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
