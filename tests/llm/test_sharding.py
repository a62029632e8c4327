import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopmill.llm import queries
from shopmill.llm.sharding import shard_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    uses_python_udf,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows


def compute_record_size(text):
    return len((text or "").encode()) + 16


def get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the size in bytes per shard."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += (
            compute_record_size(row["text"]) if "text" in row else row["size"]
        )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_splits_sample_into_forty_balanced_shards(spark, large_sample_dir):
    assignment_df = queries.shard_assignment(spark, large_sample_dir)
    assert not uses_python_udf(assignment_df)
    assert (
        assignment_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    texts = read_stored_rows(large_sample_dir, "documents", "doc_id", "text")
    expected = [
        (n, compute_record_size(text), zlib.crc32(text.encode()), "bytes", None)
        for n, text in texts
    ]
    assert_rows(assignment_df.drop("shard", "slot"), expected)
    sizes = get_shard_sizes(collect_rows(assignment_df))
    mean_size = sizes.total() / 40
    max_record_size = max(compute_record_size(text) for _, text in texts)
    assert set(sizes) == set(range(40))
    assert all(
        abs(size - mean_size) <= max(max_record_size, 0.002 * mean_size)
        for size in sizes.values()
    )


@pytest.mark.parametrize("range_bytes", [10**9, 4_000])
def test_splits_hot_key_across_shards_to_meet_tolerance(spark, range_bytes):
    rows = [
        (doc_id, "copy" if doc_id % 2 else f"{doc_id:04}") for doc_id in range(6_000)
    ]
    sharded_rows = collect_rows(
        shard_documents(documents(spark, rows), 7, None, 0.001, range_bytes)
    )
    sizes = get_shard_sizes(sharded_rows)
    assert len(sharded_rows) == len(rows) and set(sizes) == set(range(7))
    assert all(
        size == pytest.approx(sizes.total() / 7, rel=0.002) for size in sizes.values()
    )


def test_shards_are_ordered_and_balanced_with_skewed_sort_key(spark):
    doc_ids = [None, *(2**power for power in range(11, 63)), *range(-500, 500)]
    docs_df = documents(spark, [(doc_id, "text") for doc_id in doc_ids])
    sharded_rows = collect_rows(
        shard_documents(docs_df, 5, F.col("doc_id"), 0, 1_000).orderBy("shard", "slot")
    )
    assert [row["doc_id"] for row in sharded_rows] == [None, *sorted(doc_ids[1:])]
    assert max(get_shard_sizes(sharded_rows).values()) - min(
        get_shard_sizes(sharded_rows).values()
    ) <= compute_record_size("text")


@pytest.mark.parametrize(
    "rows, shards", [(make_edge_case_rows(), 40), (make_edge_case_rows(), 1), ([], 40)]
)
def test_assigns_every_edge_case_row_to_a_shard(spark, rows, shards):
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = shard_documents(docs_df, shards)
    assert_rows(sharded_df.drop("shard", "slot"), collect_rows(docs_df))
    assert sharded_df.columns == docs_df.columns
    assert set(get_shard_sizes(collect_rows(sharded_df))) <= set(range(shards))
