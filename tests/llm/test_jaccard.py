import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmill.llm import queries, sql
from shopmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from shopmill.llm.prefix_tree import PrefixTree
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

SMALL_TILE_CONFIG = SimilarityConfig(tile_sets=4, tile_shingles=400, bundle_bytes=5_000)


def extract_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def compute_expected_edges(sets):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 175 * overlap >= 75 * (len(sets[a]) + len(sets[b]))
    ]


def compute_expected_clusters(rows):
    sets = [extract_shingles(row[1]) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in compute_expected_edges(sets):
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    cluster_doc_ids = [
        [rows[index][0] for index in cluster if rows[index][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None), len(cluster))
        for row, shingles, doc_ids, cluster in zip(
            rows, sets, cluster_doc_ids, clusters
        )
    ]


def make_near_duplicate_rows():
    """Build near-duplicate cliques, stars and a chain, with many pairs near the threshold."""
    texts = []
    for seed, (num_copies, num_edits) in enumerate([(40, 1), (30, 2), (25, 3)]):
        original = generate_text(seed, 100)
        texts += [original] + [
            replace_random_words(original, f"{seed}-{n}", num_edits)
            for n in range(num_copies)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [
        " ".join(chain_words[start : start + 74])
        for start in (*range(0, 200, 10), 201, 211)
    ]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(n + 10, 8 + n % 9)}"
        for n in range(30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts + texts[:10]))


def test_sample_groups_match_brute_force_python_and_sql(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir)
    assert_rows(
        groups,
        compute_expected_clusters(
            read_stored_rows(sample_dir, "documents", "doc_id", "text")
        ),
    )
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        assert_rows(groups, conn.execute(sql.NEAR_DUPLICATE_GROUPS).fetchall())


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TILE_CONFIG])
def test_groups_are_independent_of_tile_size(spark, similarity):
    groups = find_near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), similarity
    )
    assert_rows(
        groups.drop("text_hash", "is_first"),
        compute_expected_clusters(make_near_duplicate_rows()),
    )


def test_each_edge_between_distinct_sets_is_returned_once(spark):
    sets = [extract_shingles(text) for _, text in make_near_duplicate_rows()]
    edges, members = find_similar_pairs(
        documents(spark, make_near_duplicate_rows()), SMALL_TILE_CONFIG
    )
    set_ids = {row["doc_id"]: row["set_id"] for row in collect_rows(members)}
    expected = {
        (*sorted([set_ids[a], set_ids[b]]), len(sets[a] & sets[b]))
        for a, b in compute_expected_edges(sets)
        if sets[a] != sets[b]
    }
    assert_rows(edges, list(expected))
    assert len(set(set_ids.values())) == len(set(sets))


def test_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows() + [
        (20, "ONE"),
        (21, "two  Words"),
        (22, "TWO\nwords "),
        (23, "É a"),
        (24, "é a"),
        (25, "a b c d e f g"),
        (26, "a b c d e f g h"),
        (27, "spam spam spam spam spam"),
        (28, "spam spam spam spam"),
        (0, replace_random_words(generate_text("long", 60_000), 1, 500)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows(
        find_near_duplicate_groups(docs).drop("text_hash", "is_first"),
        compute_expected_clusters(rows),
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [0, 1, 2, 3, 4, 5, 7, 7, None, None, -(2**63), 8, 21, 23, 24, 25, 28]
    assert_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=2
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force_search(members, threshold):
    sets = [np.array(sorted(tokens)) for tokens, _ in members]
    sizes = np.array([len(tokens) + num_unshared for tokens, num_unshared in members])
    matches = defaultdict(dict)
    for set_index, probes, overlaps in PrefixTree(sets[1:], sizes[1:]).matches(
        sets, sizes, threshold
    ):
        matches[set_index + 1] |= dict(zip(probes, overlaps))
    for set_index in range(1, len(sets)):
        overlaps = [len(members[set_index][0] & tokens) for tokens, _ in members]
        assert matches[set_index] == {
            probe: overlap
            for probe, overlap in enumerate(overlaps)
            if overlap >= threshold * int(sizes[set_index] + sizes[probe] - overlap)
        }
