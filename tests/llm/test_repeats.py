import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmill.llm import queries
from shopmill.llm.repeats import PartitionConfig, remove_repeats
from shopmill.llm.suffix_array import lcp_array, suffix_array
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SMALL_SIZE_CONFIG = PartitionConfig(
    bundle_bytes=1_500, shard_bytes=300, bucket_bytes=4_000, crowded=12
)


def compute_expected_removal(rows, window=50):
    """Yield expected `(doc_id, n_bytes, spans, kept)` rows by indexing every byte window."""
    ranked_texts = [
        (float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (data[n : n + window], rank) for n in range(len(data) - window + 1)
        )
    for row, (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                removal_mask[start : start + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield row[0], len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_valid_suffix_array(data, max_lcp):
    array = np.frombuffer(data, np.uint8)
    suffix_offsets = suffix_array(array)
    suffixes = [data[start:] for start in suffix_offsets]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    prefixes = [suffix[:max_lcp] for suffix in suffixes]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(array, suffix_offsets, max_lcp).tolist() == expected


@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), max_size=80).map(bytes),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(data, max_lcp):
    assert_valid_suffix_array(data, max_lcp)


def test_lcp_values_carry_over_within_lanes_on_long_input():
    assert_valid_suffix_array(
        (generate_text(1, 900) * 3 + "\0" * 300 + generate_text(2, 900)).encode(), 50
    )


def test_sample_matches_python_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in compute_expected_removal(
            read_stored_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    assert_rows(queries.repeated_text(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "sizes, window",
    [
        (PartitionConfig(), 50),
        (SMALL_SIZE_CONFIG, 50),
        (SMALL_SIZE_CONFIG, 9),
        (SMALL_SIZE_CONFIG, 2),
    ],
)
def test_results_are_independent_of_sharding(spark, sizes, window):
    rng = random.Random(window)
    source_text = generate_text("pool", 300) + "a" * 120 + "xy" * 60

    def make_overlapping_text():
        starts = rng.choices(range(len(source_text)), k=rng.randrange(5))
        substrings = [
            source_text[start : start + rng.randrange(20, 160)] for start in starts
        ]
        footer = "a footer that all of them share "
        return "".join(
            [*substrings, generate_text(rng.random(), 4), footer, *substrings[:1]]
        )

    rows = [(rng.randrange(100), make_overlapping_text()) for _ in range(120)]
    deduplicated_df = remove_repeats(documents(spark, rows), window, sizes)
    assert_rows(deduplicated_df, list(compute_expected_removal(rows, window)))


def test_handles_edge_case_rows_and_window_boundaries(spark):
    left = "L" + "0123456789" * 5
    right = "R" + "abcdefghij" * 5
    rows = make_edge_case_rows() + [
        (20, left[:50]),
        (21, right[:50]),
        (22, f"{left[:50]}{right[:50]}"),
        (23, f"<{left[:49]}>"),
        (24, f"{left[25:50]}-{right[:25]}"),
        (25, f"{left[:50]} {right[:50]}"),
        (26, "é" * 30 + "è"),
        (27, "é" * 30 + "ê"),
        (28, generate_text("long", 60_000)[100_000:300_000]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        remove_repeats(docs, sizes=PartitionConfig(shard_bytes=100_000)),
        list(compute_expected_removal(rows)),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    assert_rows(
        remove_repeats(documents(spark, rows)), list(compute_expected_removal(rows))
    )
