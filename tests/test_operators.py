"""Tests that compare the generic operators with brute-force results.

Size thresholds are set low so that small test inputs exercise the large-input code paths.
"""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmill.operators import (
    baskets,
    fixed_point,
    joins,
    learning,
    positions,
    timeline,
)
from shopmill.operators.components import connected_components
from shopmill.operators.similarity import find_similar_pairs
from shopmill.session import session_settings, get_shuffle_partitions
from shopmill.sources.scratch import checkpoint
from tests.support.compare import assert_rows


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def table(spark):
    return lambda rows, schema: checkpoint(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def test_lookup_join_does_not_match_null_keys(table):
    input_df = table([(1, "a"), (None, "b"), (0, "c")], "key long, row string")
    lookup_df = table([(1, "one"), (None, "none")], "key long, name string")
    joined_df = joins.lookup_join(input_df, lookup_df, ["key"])
    assert_rows(joined_df, [(1, "a", "one"), (None, "b", None), (0, "c", None)])
    assert_rows(
        joins.lookup_join(input_df, lookup_df, ["key"], "left_anti"),
        [(None, "b"), (0, "c")],
    )


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(table):
    left_rows = [(min(n % 5, 2), n) for n in range(100)] + [(7, 0), (None, 0)]
    right_rows = [(min(n % 9, 2), n) for n in range(80)] + [(2, 2), (8, 0), (None, 0)]
    input_dfs = table(left_rows, "k long, a long"), table(right_rows, "k long, b long")
    joined_df = joins.tiled_join(*input_dfs, ["k"], tile_rows=10)
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key == right_key and key is not None
    ]
    assert_rows(joined_df, expected)
    (max_partition_rows,) = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows < len(expected) / 3


@pytest.mark.parametrize("max_inline", [100, 3])
def test_cross_join_pairs_each_row_with_each_value(spark, table, max_inline):
    values_df = table(
        [(text,) for text in ["a", "", 'q"', "é", "💍", "x", "y"]], "value string"
    )
    expected = [
        (row_id, value) for row_id in range(4) for (value,) in values_df.collect()
    ]
    assert_rows(
        joins.cross_join_values(spark.range(4), values_df, max_inline), expected
    )


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unsorted_df = spark.range(1_000, numPartitions=5).selectExpr(
            "id * 7 % 1000 AS value"
        )
        numbered_df, row_count = positions.number_rows(
            unsorted_df, ["value"], "position"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert row_count == 1_000
    assert_rows(numbered_df, [(value, value + 1) for value in range(1_000)])


def test_rank_scores_count_strictly_lower_rows(table, chance):
    values = [
        chance.choice([0.0, -5.0, 1e300, chance.uniform(-100, 100)]) for _ in range(200)
    ]
    input_df = table([(value,) for value in values], "value double")
    expected = [(v, 1 + 5 * sum(other < v for other in values) // 200) for v in values]
    assert_rows(positions.with_rank_scores(input_df, 5, score=F.col("value")), expected)


def random_timestamps(chance, count):
    """Return random timestamps before and after the Unix epoch, with many duplicates."""
    offsets = (chance.randrange(-40, 40) for _ in range(count))
    return [datetime(1970, 1, 1) + timedelta(minutes=15 * offset) for offset in offsets]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_candidate_across_time_buckets(table, chance, forward):
    rows = [(chance.randrange(4), ts) for ts in random_timestamps(chance, 150)]
    candidates = [
        (chance.randrange(3), ts, n)
        for n, ts in enumerate(random_timestamps(chance, 20) * 2)
    ]
    matched_df = timeline.as_of_join(
        table(rows, "key long, time timestamp_ntz"),
        table(candidates, "key long, time timestamp_ntz, offer long"),
        ["key"],
        ["time"],
        forward,
    )

    def find_nearest_candidate(key, time):
        lags = [
            (time - t if forward else t - time, n) for k, t, n in candidates if k == key
        ]
        return max(
            (lag for lag in lags if lag[0] <= timedelta()), default=(None, None)
        )[1]

    expected = [(*row, find_nearest_candidate(*row)) for row in rows]
    assert_rows(matched_df.select("key", "time", "match.offer"), expected)


@pytest.mark.parametrize("span", [timedelta(minutes=30), timedelta(hours=3)])
def test_trailing_counts_include_earlier_time_buckets(table, chance, span):
    rows = [(chance.randrange(2), ts) for ts in random_timestamps(chance, 200)]
    counts_df = timeline.compute_trailing_counts(
        table(rows, "k long, t timestamp_ntz"), ["k"], "t", span
    )
    expected = [
        (k, t, sum(j == k and t - span < s <= t for j, s in rows)) for k, t in set(rows)
    ]
    assert_rows(counts_df, expected)


def test_connected_components_of_long_path_and_star_graphs(table, chance):
    path_nodes = chance.sample(range(200), 200)
    leaf_nodes = range(1_000, 1_050)
    edges = [*pairwise(path_nodes), *((2_000, leaf) for leaf in leaf_nodes), (-5, -5)]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 1_000) for n in [*leaf_nodes[1:], 2_000]
    ]
    assert_rows(connected_components(table(edges, "a long, b long")), expected)


@pytest.mark.parametrize(
    "size, staying, to_twin, onward",
    [
        (30, 0, 0, 0.15),
        (1_200, 0, 0, 0.15),
        (1_001, 0.999, 0, 0.00049),
        (6, 0, 0.9999, 0.00001),
    ],
    ids=["small", "large", "moves to itself", "moves back and forth"],
)
def test_fixed_point_solves_fast_and_slow_converging_chains(
    table, chance, size, staying, to_twin, onward
):
    edges = [
        (n, chance.randrange(size), onward) for n in range(1, size) for _ in range(2)
    ]
    edges += [(n, n ^ 1, float(to_twin)) for n in range(size // 2 * 2)]
    edges += [(n, n, float(staying)) for n in range(size)]
    base = [chance.choice([0.0, 1.0]) for _ in range(size)]
    coefficients = np.eye(size)
    for source, target, weight in edges:
        coefficients[target, source] -= weight
    solution_df = fixed_point.solve_fixed_point(
        table(enumerate(base), "node long, base double"),
        table(edges, "source long, target long, weight double"),
    )
    assert_rows(solution_df, enumerate(np.linalg.solve(coefficients, base).tolist()))


def test_page_rank_handles_cycle_and_dangling_node(table):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 1), (3, 4, 3)]
    transition_matrix = np.array(
        [[0, 1, 0, 0], [1, 0, 0, 0], [0.25, 0, 0, 0.75], [0.25] * 4]
    )
    expected = np.linalg.solve(
        np.eye(4) - 0.5 * transition_matrix.T, np.full(4, 0.5 / 4)
    )
    ranks_df = fixed_point.page_rank(
        table(edges, "source long, target long, weight long"), 0.5
    )
    assert [row.score for row in ranks_df.orderBy("node").collect()] == pytest.approx(
        expected, rel=1e-7
    )


def test_page_rank_iterates_on_closed_cycle_without_rescanning_full_graph(
    spark, monkeypatch
):
    num_nodes = 20_000
    random_edges_df = spark.range(8 * num_nodes).selectExpr(
        f"id % {num_nodes}", f"pmod(xxhash64(id), {num_nodes})"
    )
    cycle_edges_df = spark.range(3).selectExpr(
        f"{num_nodes} + id", f"{num_nodes} + 1 - id % 2"
    )
    edges_df = (
        random_edges_df.union(cycle_edges_df)
        .toDF("source", "target")
        .withColumn("weight", F.lit(1))
    )
    source, target, _ = (column.to_numpy() for column in edges_df.toArrow().columns)
    expected = np.ones(num_nodes + 3)
    for _ in range(300):
        expected = 1 + np.bincount(
            target, (0.85 * expected / np.bincount(source))[source], num_nodes + 3
        )
    original_pass = fixed_point._one_pass
    edge_counts = []

    def spy_on_pass(pass_edges_df, *args):
        edge_counts.append(pass_edges_df.count())
        return original_pass(pass_edges_df, *args)

    monkeypatch.setattr(fixed_point, "_one_pass", spy_on_pass)
    ranks = fixed_point.page_rank(edges_df, 0.85).orderBy("node").toArrow()
    np.testing.assert_allclose(ranks["score"], expected / expected.sum(), rtol=1e-6)
    assert sum(count > num_nodes for count in edge_counts) <= 5


@pytest.fixture
def mixed_baskets(chance):
    small_baskets = [
        chance.sample(range(25), chance.randrange(1, 5)) for _ in range(60)
    ]
    large_baskets = [chance.sample(range(30), 12) for _ in range(4)] + [
        list(range(20, 32))
    ] * 3
    return [sorted(items) for items in small_baskets + large_baskets]


@pytest.mark.parametrize("large", [4, 100])
def test_top_cooccurring_items_are_independent_of_large_basket_threshold(
    table, mixed_baskets, large
):
    item_counts = Counter(item for items in mixed_baskets for item in items)
    expected = []
    for item in item_counts:
        pair_counts = Counter(
            p for items in mixed_baskets if item in items for p in items if p != item
        )
        ranked_partners = sorted(
            (p for p in pair_counts if pair_counts[p] >= 2),
            key=lambda p: (-pair_counts[p], p),
        )
        for rank, partner in enumerate(ranked_partners[:3], 1):
            confidence = pair_counts[partner] / item_counts[item]
            lift = confidence * len(mixed_baskets) / item_counts[partner]
            expected.append(
                (item, rank, partner, pair_counts[partner], confidence, lift)
            )
    baskets_df = table(
        enumerate([*mixed_baskets, [], [None], None]), "basket long, items array<long>"
    )
    assert_rows(baskets.find_top_cooccurring_items(baskets_df, 3, 2, large), expected)


@pytest.mark.parametrize("large", [4, 100])
def test_frequent_itemsets_are_independent_of_large_basket_threshold(
    table, mixed_baskets, large
):
    itemset_counts = Counter(
        s for b in mixed_baskets for size in (2, 3, 4) for s in combinations(b, size)
    )
    expected = [
        (list(s), n, n / len(mixed_baskets))
        for s, n in itemset_counts.items()
        if n >= 3
    ]
    baskets_df = table(enumerate(mixed_baskets), "basket long, items array<long>")
    assert_rows(baskets.find_frequent_itemsets(baskets_df, 4, 3, large), expected)


def test_pair_generation_for_long_basket_is_balanced_across_partitions(spark):
    identical_baskets_df = spark.range(3).selectExpr(
        "id AS basket", "sequence(1L, 100L) AS items"
    )
    pairs_df = baskets._Baskets.unscoped(
        identical_baskets_df, baskets.LARGE_BASKET_SIZE
    )._small_pairs()
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_950 and max(
        partition_sizes
    ) <= 2 * 4_950 / get_shuffle_partitions(spark)


def test_large_baskets_are_not_exploded_into_all_pairs(spark):
    large_baskets_df = spark.range(2).selectExpr(
        "id AS basket", "sequence(1L, 60000L) AS items"
    )
    top_pairs_df = baskets.find_top_cooccurring_items(large_baskets_df, 2, 2).select(
        "item", "partner", "basket_count"
    )
    assert_rows(
        top_pairs_df.filter("item IN (1, 500)"),
        [(1, 2, 2), (1, 3, 2), (500, 1, 2), (500, 2, 2)],
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(table, chance, threshold):
    token_sets = [
        set(chance.sample("abcdefghijkl", chance.randrange(1, 13))) for _ in range(120)
    ]
    similarities = [
        (
            a,
            b,
            Fraction(
                len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
            ),
        )
        for a, b in combinations(range(len(token_sets)), 2)
    ]
    tokens_df = table(
        enumerate(map(list, token_sets)), "key long, tokens array<string>"
    )
    expected = [
        (a, b, float(jaccard)) for a, b, jaccard in similarities if jaccard >= threshold
    ]
    assert_rows(find_similar_pairs(tokens_df, threshold, long_set=6), expected)


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_clustering_skewed_data_leaves_no_empty_clusters(spark, distinct_points):
    points_df = spark.range(50_000).selectExpr(
        f"double(least(id, {distinct_points - 1})) AS x"
    )
    assignments = (
        learning.with_cluster(points_df, F.array("x"), 5, "cluster")
        .distinct()
        .collect()
    )
    assert len(assignments) == distinct_points
    assert {row.cluster for row in assignments} == set(range(min(5, distinct_points)))


def test_single_class_classifier_predicts_constant_smoothed_probability(table):
    training_df = table([(["a"], True)] * 2, "tokens array<string>, label boolean")
    scored_df = learning.with_probability(
        training_df, training_df, "chance", buckets=8, shrinkage=1.0
    )
    assert_rows(scored_df.select("chance"), [(0.75,)] * 2)
