import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopmill.llm import mixing, queries, sampling
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

SMALL_LAYOUT = mixing.MixLayout(block_words=40, shard_blocks=25, run_rows=10)


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * word_counts[source]
        ]
        if not capped_sources:
            return word_counts, targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * word_counts[source]
            del weights[source]


def assert_valid_mix(report, rows, shortfall=0):
    word_counts, targets = compute_expected_targets(rows)
    expected = [
        (doc_id, len(split_words(text)), word_counts[s], targets[s], s)
        for doc_id, text, s in rows
    ]
    assert_rows(report.drop("taken", "epochs"), expected)
    sampled_words = Counter()
    epochs_by_source = defaultdict(set)
    for row in collect_rows(report):
        assert 0 <= row["taken"] <= 3 * row["size"]
        sampled_words[row["source"]] += row["taken"]
        if row["size"]:
            epochs_by_source[row["source"]].add(row["epochs"])
    assert all(
        -0.5 <= targets[source] - sampled_words[source] <= 0.5 + shortfall
        for source in targets
    )
    assert all(max(epochs) - min(epochs) <= 1 for epochs in epochs_by_source.values())


def test_sample_mix_meets_word_count_targets(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert not uses_python_udf(report)
    assert_valid_mix(
        report, read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    )


def test_handles_edge_case_rows_and_capped_sources(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    assert_valid_mix(mix.account(), make_edge_case_rows(), shortfall=1)
    sampled_rows = collect_rows(mix.documents())
    assert sum(row["words"] for row in sampled_rows) == sum(
        row["taken"] for row in collect_rows(mix.account())
    )
    assert {row["unit"] for row in sampled_rows} == {"extra"}


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs))
    assert_rows(
        mix.account(), [(doc_id, 0, 0, 0.0, 0, 0, source) for doc_id, _, source in rows]
    )
    assert mix.documents().isEmpty()


def test_shards_contain_all_sources_and_are_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 10 + n % 20), "hot" if n % 8 else f"small{n % 3}")
        for n in range(600)
    ]
    equal_weights = [("hot", 1), ("small0", 1), ("small1", 1)]
    weights = spark.createDataFrame(equal_weights, "source string, weight int")
    single_partition_rows, multi_partition_rows = (
        collect_rows(
            mixing.plan_mix(
                documents(spark, rows, num_partitions), weights, 0.5, 3, SMALL_LAYOUT
            ).documents()
        )
        for num_partitions in (1, 7)
    )
    sort_key = lambda row: (row["shard"], row["slot"])
    assert sorted(single_partition_rows, key=sort_key) == sorted(
        multi_partition_rows, key=sort_key
    )
    sources_by_shard = defaultdict(list)
    for row in sorted(single_partition_rows, key=sort_key):
        assert row["slot"] == len(sources_by_shard[row["shard"]])
        sources_by_shard[row["shard"]].append(row["source"])
    assert len(sources_by_shard) == 6
    assert all(
        set(sources) == {"hot", "small0", "small1"}
        for sources in sources_by_shard.values()
    )


@pytest.mark.parametrize("shards, trees", [(1, 1), (7, 1), (100, 2)])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards, trees):
    quotas = {"a": 1_000_000, "b": 777, "c": 1, "d": 40_000, "e": 3}
    quotas_df = spark.createDataFrame(quotas.items(), "origin string, quota long")
    source_offsets, shard_sizes = Counter(), Counter()
    for row in collect_rows(
        mixing.split_quotas(quotas_df, shards, trees).orderBy("shard")
    ):
        assert row["first"] == source_offsets[row["origin"]]
        source_offsets[row["origin"]] += row["count"]
        shard_sizes[row["shard"]] += row["count"]
    assert source_offsets == quotas and set(shard_sizes) == set(range(shards))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= trees


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = (4, 3, 2), 20_000
    sample_col = sampling.multivariate_hypergeometric(
        F.lit(list(counts)), F.lit(4), F.col("id")
    )
    frequencies = Counter(
        tuple(outcome)
        for (outcome,) in spark.range(trials).select(sample_col).collect()
    )
    assert len(frequencies) == 11
    for outcome, observed in frequencies.items():
        expected = trials * math.prod(map(math.comb, counts, outcome)) / math.comb(9, 4)
        assert sum(outcome) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


def test_large_hypergeometric_samples_have_expected_mean_and_stddev(spark):
    sample_col = sampling.hypergeometric(
        F.lit(10**5), F.lit(3 * 10**5), F.lit(2 * 10**5), F.col("id")
    )
    mean, stddev = (
        spark.range(1_000).agg(F.avg(sample_col), F.stddev(sample_col)).first()
    )
    assert mean == pytest.approx(50_000, abs=20) and stddev == pytest.approx(
        136.9, rel=0.1
    )


@pytest.mark.parametrize("size", [1, 2, 1_000])
def test_permutations_are_one_to_one(spark, size):
    permuted_index = sampling.permute_index(F.col("id"), F.lit(size), F.lit(7))
    permuted_df = spark.range(size).withColumn("to", permuted_index)
    assert_rows(permuted_df.select("to"), [(index,) for index in range(size)])
    assert permuted_df.filter("id = to").count() <= 6
