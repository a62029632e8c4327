"""Build each document's set of word shingles, globally ordered rarest first for prefix filtering."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopmill.llm.arrays import (
    lengths_to_offsets,
    flatten_texts,
    batch_slices,
    concat_ranges,
    run_offsets,
    shingle_hashes,
    word_hashes,
)
from shopmill.llm.bundles import Tally, store_bundles
from shopmill.llm.corpus import document_key
from shopmill.sources.scratch import Workspace

_SCHEMA = (
    "row long, doc_id long, text_hash long, n_shingles long,"
    " digest binary, prefix long, tokens array<long>"
)
# Lower-cases A to Z and maps ASCII whitespace to spaces.
_TRANSLATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BYTES_PER_WORD = 6
_BYTES_PER_BATCH = 512 * 1024
_HASH_BITS = 56


def store_ordered_sets(
    docs: DataFrame,
    workspace: Workspace,
    shingle_size: int,
    threshold: Fraction,
    bundle_bytes: int,
) -> DataFrame:
    """Store each row's `row, doc_id, text_hash, n_shingles, digest, prefix, tokens`.

    Shingles unique to one row sort first and cannot match, so they are omitted from `tokens`.
    Two similar sets share one of their first `prefix` tokens. A set with no such token has no
    matches, and its last three columns are null. Equal sets have equal digests, and the tokens
    are stored only for the first occurrence in each bundle.
    """
    with Workspace(docs.sparkSession) as text_workspace:
        keyed_docs = docs.select(document_key().alias("key"), "text").select(
            "key.*", "text"
        )
        bundles = store_bundles(keyed_docs, text_workspace, bundle_bytes)
        tally = Tally.sized_for(bundles.text_bytes // _BYTES_PER_WORD)
        tally_results = tally.answers(
            bundles, lambda rows: distinct_shingles(rows["text"], shingle_size)[0]
        )

        def order_shingles(
            _: int, rows: pa.RecordBatch, tally_results: pa.Table
        ) -> pa.Table:
            shingles, offsets = distinct_shingles(rows["text"], shingle_size)
            return _build_ordered_sets(
                rows,
                shingles,
                offsets,
                tally.totals(shingles, tally_results),
                threshold,
            )

        return workspace.store(bundles.beside(tally_results, order_shingles, _SCHEMA))


def distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the per-text offsets."""
    shingle_sets = []
    for batch in batch_slices(flatten_texts(texts)[1], _BYTES_PER_BATCH):
        words, offsets = word_hashes(texts[batch], _TRANSLATION_TABLE)
        lengths = np.diff(offsets)
        # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
        starts = offsets + (shingle_size - 1) * np.arange(len(offsets))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words
        hashes = shingle_hashes(padded, shingle_size)
        counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            doc_shingles = np.sort(hashes[start : start + count])
            shingle_sets.append(doc_shingles[run_offsets(doc_shingles)[:-1]])
    return np.concatenate(shingle_sets), lengths_to_offsets(
        np.array([len(doc_shingles) for doc_shingles in shingle_sets])
    )


def _build_ordered_sets(
    rows: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    shared_indexes = np.flatnonzero(frequencies > 1)
    # A token is a hash with its log frequency in the high bits, so ascending order is rarest first.
    log_frequencies = (3 * np.log2(frequencies[shared_indexes] + 0.5)).astype(np.int64)
    tokens = log_frequencies << _HASH_BITS | (
        shingles[shared_indexes] >> (64 - _HASH_BITS)
    ).astype(np.int64)
    digests = []
    prefix_lengths = []
    token_sets = []
    seen_digests = {None}
    for doc_shingles, doc_tokens in zip(
        np.split(shingles, offsets[1:-1]),
        np.split(tokens, np.searchsorted(shared_indexes, offsets[1:-1])),
    ):
        prefix_length = (
            len(doc_tokens) - max(math.ceil(threshold * len(doc_shingles)), 1) + 1
        )
        digest = (
            hashlib.blake2b(doc_shingles, digest_size=16).digest()
            if prefix_length > 0
            else None
        )
        digests.append(digest)
        prefix_lengths.append(prefix_length if digest else None)
        token_sets.append(None if digest in seen_digests else np.sort(doc_tokens))
        seen_digests.add(digest)
    return pa.table(
        {name: rows[name] for name in ("row", "doc_id", "text_hash")}
        | {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "prefix": pa.array(prefix_lengths, pa.int64()),
            "tokens": pa.array(token_sets, pa.list_(pa.int64())),
        }
    )
