import re

import numpy as np
import pytest

from shopmill.llm import queries
from shopmill.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from shopmill.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_leaks_by_id(spark, rows, items, config=MatchConfig()):
    results = collect_rows(
        find_leaks(documents(spark, rows), make_benchmark(spark, items), config)
    )
    return {
        row["doc_id"]: [tuple(leak.values()) for leak in row["leaks"]]
        for row in results
    }


@pytest.mark.parametrize("size", [1, 14, 255, 300])
def test_sliding_simhash_matches_bitwise_majority(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 700, np.uint64
    ) | np.uint64(1)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    majorities = [
        2 * bits[n : n + size].sum(0) > size for n in range(len(features) - size + 1)
    ]
    expected = [
        sum(1 << int(bit) for bit in np.flatnonzero(mask)) for mask in majorities
    ]
    assert SlidingSimHash(features, size).windows(size).tolist() == expected


def test_simhash_of_identical_features_is_unaffected_by_counter_overflow():
    feature = 0x0123456789ABCDEF
    simhash = SlidingSimHash(np.full(300, feature, np.uint64), 64)
    for size in range(1, 65):
        assert simhash.windows(size).tolist() == [feature] * (301 - size)


@pytest.mark.parametrize("count", [0, 1, 4])
def test_input_shorter_than_window_has_no_fingerprints_or_matches(count):
    fingerprints = SlidingSimHash(np.ones(count, np.uint64), 5).windows(5)
    assert fingerprints.tolist() == []
    assert list(HammingIndex(np.ones(1, np.uint64), 3).search(fingerprints)) == []


@pytest.mark.parametrize(
    "spread", [(11, 0, 0, 0), (0, 0, 0, 11), (3, 3, 3, 2), (2, 3, 3, 3)]
)
def test_hamming_radius_is_exact_for_bit_flips_across_blocks(spread):
    fingerprints = np.array([0xFEDCBA9876543210], np.uint64)
    boundary_mask = sum(
        (2**bits - 1) << (16 * block + 1) for block, bits in enumerate(spread)
    )
    probes = fingerprints ^ np.array([boundary_mask | 1, boundary_mask], np.uint64)
    results = HammingIndex(fingerprints, 11).search(probes)
    assert {match for columns in results for match in zip(*columns)} == {(1, 0, 11)}


@pytest.mark.parametrize("radius", [0, 2, 3, 4, 7, 9, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 14])
        for n in range(5_000)
    ]
    probes = np.resize(fingerprints, 5_000) ^ np.array(flip_masks, np.uint64)
    results = HammingIndex(fingerprints, radius).search(probes)
    matches = {pair for *index_columns, _ in results for pair in zip(*index_columns)}
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    benchmark_rows = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    items = [(item_id, normalise(text)) for item_id, text in benchmark_rows]
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        normalised_text = normalise(text)
        leaked_ids = [
            str(item_id) for item_id, item in items if item in normalised_text
        ]
        expected.append(
            (
                doc_id,
                bool(leaked_ids),
                len(leaked_ids),
                ",".join(leaked_ids),
                float(bool(leaked_ids)),
            )
        )
    assert sum(row[1] for row in expected) > 10
    assert_rows(queries.benchmark_leaks(spark, sample_dir), expected)


@pytest.mark.parametrize("block_bytes", [10**6, 3_000])
def test_detects_items_of_any_length_at_any_offset(spark, block_bytes):
    items = [(size, generate_text(f"item {size}", size)) for size in (5, 17, 43, 333)]
    items += [(1, "xylophone"), (2, "quartz glyph")]
    rows = [
        (size, f"{generate_text(size, 16_380)} {text} {generate_text('end', 9)}")
        for size, text in items
    ]
    reformatted_text = "“" + items[2][1].upper().replace(" ", "”,\n— ")
    first_half = items[2][1].split()[:21]
    second_half = items[2][1].split()[21:]
    rows += [
        (50, reformatted_text),
        (51, " ".join(first_half)),
        (52, " ".join(second_half)),
    ]
    rows += [(53, f"{items[1][1]} {items[0][1]} {items[1][1]}")]
    rows += [(54, " ".join(sorted(first_half + second_half)))]
    expected = {size: [(size, 16_380, size, 1.0)] for size, _ in items}
    expected |= {50: [(43, 0, 43, 1.0)], 51: [], 52: [], 54: []}
    expected |= {53: [(5, 17, 5, 1.0), (17, 0, 17, 1.0)]}
    assert (
        find_leaks_by_id(spark, rows, items, MatchConfig(block_bytes=block_bytes))
        == expected
    )


def test_multiple_blocks_use_single_pass_without_collecting_items(
    spark, tmp_path, monkeypatch
):
    items = [(n, generate_text(f"item {n}", 20 + n)) for n in range(6)]
    rows = [(1, " ".join(text for _, text in items)), (2, generate_text("clean", 80))]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    monkeypatch.setattr(
        type(docs), "toLocalIterator", lambda _: pytest.fail("Items collected.")
    )
    leaks_df = find_leaks(
        docs, make_benchmark(spark, items), MatchConfig(block_bytes=1)
    )
    assert set(leaks_df.inputFiles()) == set(docs.inputFiles())
    item_ids_by_doc = {
        row["doc_id"]: [leak["item_id"] for leak in row["leaks"]]
        for row in collect_rows(leaks_df)
    }
    assert item_ids_by_doc == {1: list(range(6)), 2: []}


def test_detects_most_edited_copies(spark):
    items = [(n, generate_text(f"item {n}", 45 + n % 60)) for n in range(300)]
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {replace_random_words(text, n, 1)} {generate_text(-n, 30)}",
        )
        for n, text in items
    ]
    leaks_by_id = find_leaks_by_id(spark, rows, items)
    assert all(
        item_id == n and 0.75 <= score < 1
        for n in leaks_by_id
        for item_id, _, _, score in leaks_by_id[n]
    )
    assert sum(map(len, leaks_by_id.values())) >= 0.97 * len(items)


def test_word_edit_in_short_item_penalises_only_affected_shingles(spark):
    items = [(n, generate_text(f"item {n}", 24 + n % 15)) for n in range(150)]
    # Apply a synthetic one-word edit to each item.
    edited_items = [
        (n, " ".join([*text.split()[:12], "x", *text.split()[13:]]))
        for n, text in items
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}")
        for n, text in edited_items
    ]
    leaks = [
        leak
        for doc_leaks in find_leaks_by_id(spark, rows, items).values()
        for leak in doc_leaks
    ]
    assert len(leaks) >= 0.85 * len(items)
    assert all(0.75 <= score <= (size - 9) / (size - 4) for _, _, size, score in leaks)


def test_surrounding_text_does_not_lower_partial_match_score(spark):
    items = [(n, generate_text(f"item {n}", 54)) for n in range(100)]
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(f'item {n}', 46)} {generate_text(-n, 30)}",
        )
        for n, _ in items
    ]
    scores = [
        leak[-1]
        for doc_leaks in find_leaks_by_id(spark, rows, items).values()
        for leak in doc_leaks
    ]
    assert len(scores) >= 0.7 * len(items)
    assert max(scores) == 42 / 50


def test_shared_template_is_not_flagged_as_leak(spark):
    template = generate_text("template", 80)
    items = [(n, f"{template} {generate_text(n, 8)}") for n in range(200)]
    leaks_by_id = find_leaks_by_id(
        spark, [(1, f"{template} {generate_text('new', 8)}"), (2, items[7][1])], items
    )
    assert leaks_by_id == {1: [], 2: [(7, 0, 88, 1.0)]}


def test_handles_edge_case_documents_and_items(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    leaked_item = (None, generate_text("no id", 20))
    clean_df = drop_leaks(
        docs,
        make_benchmark(
            spark, [(1, None), (2, ""), (3, "?!"), leaked_item, leaked_item]
        ),
    )
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df,
        [
            row
            for row in collect_rows(docs)
            if row["text"] != generate_text("no id", 80)
        ],
    )
    assert drop_leaks(docs, make_benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert drop_leaks(docs, make_benchmark(spark, [(3, "?!")])).count() == len(
        make_edge_case_rows()
    )
    assert find_leaks_by_id(spark, [], [leaked_item]) == {}
