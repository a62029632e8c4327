"""Count fingerprints across a corpus and join the totals back to each document.

The corpus is stored as bundles: compressed row batches of bounded size. Each bundle pre-aggregates
its fingerprint counts and shuffles them to hash buckets as packed arrays. A bucket returns counts
only for fingerprints that also occur in another bundle. This limits skew: no row can overload a
bundle, and a fingerprint present in every document adds just one entry per bundle.

Fingerprints are compared by their bucket and a 32-bit tag. Collisions can therefore inflate a
total (about one in a thousand), but totals are never undercounted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import binary_array, flatten_texts, run_offsets
from shopmill.llm.corpus import limit_arrow_batch_bytes
from shopmill.session import get_shuffle_partitions
from shopmill.sources.scratch import Workspace

BUNDLE_BYTES = 4 * 1024**2

_FINGERPRINTS_PER_BUCKET = 1_000_000
_COUNTS_SCHEMA = "bundle long, bucket long, tags binary, counts binary"
_TAG_BITS = 32
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class Bundles:
    """A materialised corpus: a `(bundle, packed)` table, its text size in bytes and task count."""

    table: DataFrame
    text_bytes: int
    tasks: int

    def beside(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup bundles with messages and apply `func` to each bundle's id, rows and messages."""

        def apply_to_bundle(bundle: pa.Table, bundle_messages: pa.Table) -> pa.Table:
            return func(
                bundle["bundle"][0].as_py(),
                _deserialise_batch(bundle["packed"][0]),
                bundle_messages,
            )

        # Bundles are small but costly to process, so partitions must not be coalesced by size.
        grouped_bundles, grouped_messages = (
            df.repartition(self.tasks, "bundle").groupBy("bundle")
            for df in (self.table, messages)
        )
        return grouped_bundles.cogroup(grouped_messages).applyInArrow(
            apply_to_bundle, schema
        )


def store_bundles(df: DataFrame, workspace: Workspace, bundle_bytes: int) -> Bundles:
    """Materialise a DataFrame with a `text` column as bundles, adding a unique `row` id."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = len(flatten_texts(batch["text"])[0])
            yield pa.record_batch(
                {
                    "bundle": batch["row"][:1],
                    "size": [size],
                    "packed": [_serialise_batch(batch)],
                }
            )

    spark = df.sparkSession
    indexed_df = df.withColumn("row", F.monotonically_increasing_id())
    packed_df = indexed_df.mapInArrow(
        pack_batches, "bundle long, size long, packed binary"
    )
    with limit_arrow_batch_bytes(spark, bundle_bytes):
        table = workspace.store(packed_df)
    text_bytes, num_bundles = table.agg(F.sum("size"), F.count("*")).first()
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return Bundles(
        table.drop("size"), text_bytes or 0, min(num_tasks, num_bundles or 1)
    )


@dataclass(frozen=True)
class Tally:
    """A distributed counter that aggregates fingerprints across bundles using hash buckets."""

    buckets: int

    @classmethod
    def sized_for(cls, num_fingerprints: int) -> "Tally":
        """Create a counter with enough buckets for the estimated number of fingerprints."""
        return cls(num_fingerprints // _FINGERPRINTS_PER_BUCKET + 1)

    def answers(
        self, bundles: Bundles, fingerprint_func: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return messages with the counts of each bundle's fingerprints in all other bundles."""

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, packed in zip(
                    batch["bundle"].to_pylist(), batch["packed"]
                ):
                    yield self._report(
                        bundle_id, fingerprint_func(_deserialise_batch(packed))
                    )

        partial_counts = bundles.table.mapInArrow(emit_partial_counts, _COUNTS_SCHEMA)
        by_bucket = partial_counts.repartition(bundles.tasks, "bucket").groupBy(
            "bucket"
        )
        return by_bucket.applyInArrow(_count_shared_fingerprints, _COUNTS_SCHEMA)

    def totals(
        self, fingerprints: np.ndarray, messages: pa.Table | None = None
    ) -> np.ndarray:
        """Return each fingerprint's local count plus its count in other bundles from `messages`."""
        keys = self._keys(fingerprints)
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        counts = np.diff(offsets)
        if messages:
            bucket_ids, tags, remote_counts = _entries(messages, "bucket")
            shared_keys = bucket_ids.astype(np.uint64) << _TAG_BITS | tags
            counts[
                np.searchsorted(keys[order[offsets[:-1]]], shared_keys)
            ] += remote_counts
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(np.minimum(counts, _MAX_COUNT), np.diff(offsets))
        return totals

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        bucket_ids = (fingerprints >> _TAG_BITS) * np.uint64(self.buckets) >> _TAG_BITS
        return bucket_ids << _TAG_BITS | fingerprints.astype(np.uint32)

    def _report(self, bundle_id: int, fingerprints: np.ndarray) -> pa.RecordBatch:
        keys = np.sort(self._keys(fingerprints))
        offsets = run_offsets(keys)
        keys = keys[offsets[:-1]]
        bucket_ids = (keys >> _TAG_BITS).astype(np.int64)
        return _build_messages(
            np.full(len(keys), bundle_id), bucket_ids, keys, np.diff(offsets)
        )


def _count_shared_fingerprints(reports: pa.Table) -> pa.Table:
    bundle_ids, tags, counts = _entries(reports, "bundle")
    order = np.argsort(tags)
    offsets = run_offsets(tags[order])
    tag_totals = np.add.reduceat(counts[order], offsets[:-1], dtype=np.int64)
    remote_counts = np.empty(len(tags), np.int64)
    remote_counts[order] = np.repeat(tag_totals, np.diff(offsets))
    remote_counts = np.minimum(remote_counts - counts, _MAX_COUNT)
    shared = np.flatnonzero(remote_counts)
    bucket_ids = np.full(len(shared), reports["bucket"][0].as_py())
    return pa.table(
        _build_messages(
            bundle_ids[shared], bucket_ids, tags[shared], remote_counts[shared]
        )
    )


def _build_messages(
    bundle_ids: np.ndarray, bucket_ids: np.ndarray, tags: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of entries with the same bundle and bucket into one row."""
    offsets = np.union1d(run_offsets(bundle_ids), run_offsets(bucket_ids))
    columns = {"bundle": bundle_ids[offsets[:-1]], "bucket": bucket_ids[offsets[:-1]]}
    for name, values in (("tags", tags), ("counts", counts)):
        columns[name] = binary_array(values.astype(np.uint32), offsets).cast(
            pa.binary()
        )
    return pa.record_batch(columns)


def _entries(
    messages: pa.Table, id_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into arrays of each entry's `id_column` value, tag and count."""
    tags, offsets = flatten_texts(messages["tags"].combine_chunks())
    counts, _ = flatten_texts(messages["counts"].combine_chunks())
    ids = np.repeat(messages[id_column].to_numpy(), np.diff(offsets) // 4)
    return ids, tags.view(np.uint32), counts.view(np.uint32)


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batch(packed: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
