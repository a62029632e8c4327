"""Exact substring deduplication across documents, using suffix arrays.

Distributes Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022):

1. Build a suffix array and an LCP array for each shard of the corpus. This resolves duplicates
   within the shard and retains one document's copy of each window.
2. Equal windows have the same minimizer (anchor), so only windows whose minimizer also occurs in
   another shard can have duplicates there. Shuffle these to the minimizer's bucket, combining
   adjacent windows into one passage.
3. In each bucket, sort the passages shard by shard and merge the results by binary search.

Hashes are used only for partitioning. Windows are compared by their bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_texts,
    concat_ranges,
    run_offsets,
    mix64,
)
from shopmill.llm.bundles import BUNDLE_BYTES, Tally, store_bundles
from shopmill.llm.passages import (
    ORIGIN_DTYPE,
    Passages,
    SortedWindows,
    compute_minimizers,
    merge_spans,
    find_duplicate_windows,
)
from shopmill.sources.scratch import Workspace

WINDOW_BYTES = 50

_BUCKETED_PASSAGES_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "passages": pa.binary(), "beaten": pa.binary()}
)
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which never affect the result.

    One bucket is created per `bucket_bytes` of the corpus. A minimizer that occurs more than
    `crowded` times is a hot key, so its windows are partitioned by all their bytes to avoid skew.
    """

    bundle_bytes: int = 2 * BUNDLE_BYTES
    shard_bytes: int = 512 * 1024
    bucket_bytes: int = 4 * 1024**2
    crowded: int = 10_000


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every substring of `window` bytes that also occurs in a row with a smaller `doc_id`.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` and the `kept` bytes for every row.
    Texts are read as UTF-8, and a span may split a character. Substrings never cross documents and
    are matched against the original input. A null text is treated as empty. Rows with equal ids
    are not deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("A window holds at least two bytes.")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    bundles = store_bundles(texts, Workspace(docs.sparkSession), sizes.bundle_bytes)
    finder = _RepeatFinder(
        window,
        sizes,
        Tally.sized_for(4 * bundles.text_bytes // (window + 3)),
        bundles.text_bytes // sizes.bucket_bytes + 1,
    )
    tally_results = finder.tally.answers(bundles, finder.bundle_anchors)
    bucketed_passages = bundles.beside(
        tally_results, finder.sort_bundle, "bucket long, passages binary, beaten binary"
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return finder.merge_bucket(batches)

    by_bucket = bucketed_passages.repartition(bundles.tasks, "bucket").groupBy("bucket")
    duplicate_spans = by_bucket.applyInArrow(merge, "bundle long, beaten binary")
    return bundles.beside(duplicate_spans, _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _RepeatFinder:
    """The deduplication steps that run on executors."""

    window: int
    sizes: PartitionConfig
    tally: Tally
    buckets: int

    def bundle_anchors(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return the minimizer hash of each run of windows in the rows."""
        shards = self._shards(_as_passages(0, rows))
        return _concat_arrays(
            (self._anchored_runs(shard)[2] for shard in shards), np.uint64
        )

    def sort_bundle(
        self, bundle_id: int, rows: pa.RecordBatch, tally_results: pa.Table
    ) -> pa.Table:
        """Find duplicates within each shard and assign cross-shard candidates to buckets."""
        passages = _as_passages(bundle_id, rows)
        shards = list(self._shards(passages))
        runs = [self._anchored_runs(shard) for shard in shards]
        totals = self.tally.totals(
            _concat_arrays((hashes for *_, hashes in runs), np.uint64), tally_results
        )
        totals = np.split(
            totals, np.cumsum([len(hashes) for *_, hashes in runs], dtype=np.int64)
        )
        local_duplicates = []
        candidates = []
        bucket_ids = []
        for shard, (starts, counts, hashes), global_counts in zip(shards, runs, totals):
            _, is_duplicate = find_duplicate_windows(shard, self.window)
            local_duplicates.append(self._spans(shard, is_duplicate))
            is_shared = global_counts > self.tally.totals(hashes)
            is_hot = global_counts > self.sizes.crowded
            for mask, by_window in (
                (is_shared & ~is_hot, False),
                (is_shared & is_hot, True),
            ):
                positions = concat_ranges(starts[mask], counts[mask])
                if by_window and len(positions):
                    keys = mix64(
                        compute_minimizers(shard.data, self.window, self.window)[
                            positions
                        ]
                    )
                else:
                    keys = np.repeat(hashes[mask], counts[mask])
                run_starts, run_lengths, keys = _find_runs(
                    positions[~is_duplicate[positions]], keys[~is_duplicate[positions]]
                )
                candidates.append(
                    shard.origins_of(run_starts, run_lengths + self.window - 1)
                )
                bucket_ids.append(keys % self.buckets)

        records = list(
            _partition_passages(
                passages,
                _concat_arrays(candidates, ORIGIN_DTYPE),
                _concat_arrays(bucket_ids, np.uint64),
            )
        )
        # Emit local duplicates in the same table, so that this step has one output and runs once.
        bundle_bucket = int(mix64(np.array([bundle_id], np.uint64))[0]) % self.buckets
        records.append(
            {
                "bucket": bundle_bucket,
                "beaten": _concat_arrays(local_duplicates, ORIGIN_DTYPE).tobytes(),
            }
        )
        return pa.Table.from_pylist(records, _BUCKETED_PASSAGES_SCHEMA)

    def merge_bucket(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Stream a bucket and yield duplicate spans, holding only retained windows in memory."""
        stack: list[SortedWindows] = []
        for batch in batches:
            unpacked = Passages.unpack(batch["passages"].drop_null().to_pylist())
            passages, duplicate_origins = unpacked.without_copies()
            duplicate_spans = [duplicate_origins, _deserialise_origins(batch["beaten"])]
            for shard in self._shards(passages):
                order, is_duplicate = find_duplicate_windows(shard, self.window)
                duplicate_spans.append(self._spans(shard, is_duplicate))
                is_retained = shard.window_starts(self.window) & ~is_duplicate
                stack.append(
                    SortedWindows.of(shard, order[is_retained[order]], self.window)
                )
                while len(stack) > 1 and len(stack[-2].strings) < 2 * len(
                    stack[-1].strings
                ):
                    duplicate_spans.append(_merge_top(stack))
            yield _group_by_bundle(duplicate_spans)
        yield _group_by_bundle([_merge_top(stack) for _ in stack[1:]])

    def _shards(self, passages: Passages) -> Iterator[Passages]:
        return passages.shards(self.sizes.shard_bytes, self.window)

    def _anchored_runs(
        self, shard: Passages
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and minimizer hash of each run that shares a minimizer."""
        minimizers = compute_minimizers(
            shard.data, self.window, max((self.window - 1) // 2, 1)
        )
        is_window_start = shard.window_starts(self.window)
        is_boundary = np.zeros(len(is_window_start) + 1, bool)
        is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (
            is_window_start[1:] != is_window_start[:-1]
        )
        is_boundary[lengths_to_offsets(shard.origins["size"])] = True
        offsets = np.flatnonzero(is_boundary)
        is_valid_run = is_window_start[offsets[:-1]]
        starts = offsets[:-1][is_valid_run]
        return starts, np.diff(offsets)[is_valid_run], mix64(minimizers[starts])

    def _spans(self, shard: Passages, is_duplicate: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(is_duplicate)
        run_starts, run_lengths, _ = _find_runs(
            positions, np.zeros(len(positions), bool)
        )
        return shard.origins_of(run_starts, run_lengths + self.window - 1)


def _as_passages(bundle_id: int, rows: pa.RecordBatch) -> Passages:
    data, offsets = flatten_texts(rows["text"])
    origins = np.empty(len(rows), ORIGIN_DTYPE)
    origins["doc"] = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    origins["bundle"], origins["start"], origins["size"] = (
        bundle_id,
        offsets[:-1],
        np.diff(offsets),
    )
    return Passages(data, origins)


def _find_runs(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and key of each run of consecutive positions with the same key."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
    offsets = np.flatnonzero(is_boundary)
    return positions[offsets[:-1]], np.diff(offsets), keys[offsets[:-1]]


def _partition_passages(
    source: Passages, origins: np.ndarray, bucket_ids: np.ndarray
) -> Iterator[dict]:
    order = np.argsort(bucket_ids, kind="stable")
    for start, end in pairwise(run_offsets(bucket_ids[order])):
        bucket_origins = origins.take(order[start:end])
        passages = Passages(
            source.data[concat_ranges(bucket_origins["start"], bucket_origins["size"])],
            bucket_origins,
        )
        yield {"bucket": int(bucket_ids[order[start]]), "passages": passages.pack()}


def _merge_top(stack: list[SortedWindows]) -> np.ndarray:
    top = stack.pop()
    stack[-1], duplicate_spans = stack[-1].merge(top)
    return merge_spans(duplicate_spans)


def _group_by_bundle(duplicate_spans: list[np.ndarray]) -> pa.RecordBatch:
    origins = merge_spans(_concat_arrays(duplicate_spans, ORIGIN_DTYPE))
    offsets = run_offsets(origins["bundle"])
    packed = binary_array(origins.view(np.uint8), offsets * ORIGIN_DTYPE.itemsize).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"bundle": origins["bundle"][offsets[:-1]], "beaten": packed}
    )


def _remove_spans(_: int, rows: pa.RecordBatch, messages: pa.Table) -> pa.Table:
    data, offsets = flatten_texts(rows["text"])
    duplicate_spans = merge_spans(_deserialise_origins(messages["beaten"]))
    starts = duplicate_spans["start"]
    ends = duplicate_spans["start"] + duplicate_spans["size"]
    row_indexes = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(duplicate_spans) + 1, bool)
    is_boundary[1:-1] = (starts[1:] != ends[:-1]) | (
        row_indexes[1:] != row_indexes[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    row_indexes = row_indexes[is_boundary[:-1]]

    span_offsets = np.searchsorted(row_indexes, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indexes], ends - offsets[row_indexes]], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": binary_array(retained_bytes, retained_offsets).cast(pa.binary()),
        }
    )


def _deserialise_origins(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), ORIGIN_DTYPE)


def _concat_arrays(arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])
