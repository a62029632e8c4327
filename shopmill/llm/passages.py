"""Concatenated document passages and detection of windows duplicated from earlier documents.

A window is a fixed-length byte string within a single passage. It is a duplicate if the same
string starts in a document with a smaller id.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopmill.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_byte_values,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from shopmill.llm.suffix_array import lcp_array, suffix_array

# The origin of a passage: its document and its byte range within that document's bundle.
ORIGIN_DTYPE = np.dtype(
    [("doc", "<i8"), ("bundle", "<i8"), ("start", "<i8"), ("size", "<i8")]
)


class Passages(NamedTuple):
    """Concatenated passage bytes and the origin of each passage."""

    data: np.ndarray
    origins: np.ndarray

    @classmethod
    def unpack(cls, payloads: Iterable[bytes]) -> "Passages":
        """Deserialise and concatenate payloads produced by `pack`."""
        texts, origins = [], []
        for payload in payloads:
            origins_size, data_size = np.frombuffer(payload, "<u4", 2).tolist()
            content = pa.decompress(
                payload[8:], origins_size + data_size, "zstd", asbytes=True
            )
            origins.append(content[:origins_size])
            texts.append(content[origins_size:])
        data = np.frombuffer(b"".join(texts), np.uint8)
        return cls(data, np.frombuffer(b"".join(origins), ORIGIN_DTYPE))

    def pack(self) -> bytes:
        """Serialise the passages into a single compressed payload."""
        sizes = np.array([self.origins.nbytes, self.data.nbytes], "<u4")
        content = self.origins.tobytes() + self.data.tobytes()
        return sizes.tobytes() + pa.compress(content, "zstd", asbytes=True)

    def origins_of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the origins of byte ranges, each of which must lie within one passage."""
        offsets = lengths_to_offsets(self.origins["size"])
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        origins = self.origins.take(passage_indices)
        origins["start"] += starts - offsets[passage_indices]
        origins["size"] = sizes
        return origins

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> "Passages":
        """Extract byte ranges as new passages. Each range must lie within one passage."""
        return Passages(
            self.data[concat_ranges(starts, sizes)], self.origins_of(starts, sizes)
        )

    def shards(self, shard_bytes: int, window_size: int) -> Iterator["Passages"]:
        """Yield shards of bounded size that overlap just enough to contain each window once."""
        offsets = lengths_to_offsets(self.origins["size"])
        for start in range(0, len(self.data) - window_size + 1, shard_bytes):
            end = min(start + shard_bytes + window_size - 1, len(self.data))
            splits = np.union1d(
                [start, end], offsets[(start < offsets) & (offsets < end)]
            )
            yield Passages(
                self.data[start:end], self.origins_of(splits[:-1], np.diff(splits))
            )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return a mask of the byte positions where a complete window starts."""
        sizes = self.origins["size"]
        window_counts = np.maximum(sizes - window_size + 1, 0)
        lengths = np.column_stack([window_counts, sizes - window_counts]).ravel()
        return np.repeat(np.tile([True, False], len(sizes)), lengths)

    def without_copies(self) -> tuple["Passages", np.ndarray]:
        """Drop passages duplicated from a smaller document id; also return the dropped origins."""
        offsets = lengths_to_offsets(self.origins["size"])
        doc_ids = self.origins["doc"]
        codes = binary_array(self.data, offsets).dictionary_encode().indices.to_numpy()
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        is_first = doc_ids == min_doc_ids[codes]
        return (
            self.cut(offsets[:-1][is_first], self.origins["size"][is_first]),
            self.origins[~is_first],
        )


class SortedWindows(NamedTuple):
    """Windows deduplicated across documents, in suffix order. Equal windows share a document."""

    strings: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, shard: Passages, starts: np.ndarray, window_size: int
    ) -> "SortedWindows":
        """Extract the windows at `starts`, which must already be in suffix order."""
        strings = sliding_byte_values(shard.data, f"S{window_size}")
        return cls(strings[starts], shard.origins_of(starts, window_size))

    def merge(self, other: "SortedWindows") -> tuple["SortedWindows", np.ndarray]:
        """Merge two shards by binary search; also return the origins of the dropped duplicates."""
        if not len(self.strings):
            return other, other.origins[:0]
        positions = np.searchsorted(self.strings, other.strings)
        matches = np.flatnonzero(
            self.strings.take(positions, mode="clip") == other.strings
        )
        self_ids = self.origins["doc"][positions[matches]]
        other_ids = other.origins["doc"][matches]
        replacements = matches[other_ids < self_ids]
        replacements = replacements[run_offsets(positions[replacements])[:-1]]
        ends = np.searchsorted(self.strings, other.strings[replacements], "right")

        size = len(self.strings)
        is_duplicate = np.zeros(size + len(positions), bool)
        is_duplicate[
            concat_ranges(positions[replacements], ends - positions[replacements])
        ] = True
        is_duplicate[size + matches[self_ids < other_ids]] = True
        order = np.insert(np.arange(size), positions, size + np.arange(len(positions)))
        order = order[~is_duplicate[order]]
        strings, origins = (np.concatenate(arrays) for arrays in zip(self, other))
        return (
            SortedWindows(strings.take(order), origins.take(order)),
            origins[is_duplicate],
        )


def find_duplicate_windows(
    shard: Passages, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's suffix array and a per-byte mask of where duplicates within it start."""
    suffixes = suffix_array(shard.data)
    matches_previous = np.append(
        lcp_array(shard.data, suffixes, window_size) == window_size, False
    )
    repeated = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    starts = suffixes[repeated]
    groups = np.cumsum(~matches_previous[repeated])
    is_complete = shard.window_starts(window_size)[starts]
    starts = starts[is_complete]
    offsets = run_offsets(groups[is_complete])
    doc_ids = shard.origins_of(starts, window_size)["doc"]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[starts[doc_ids > min_doc_ids]] = True
    return suffixes, is_duplicate


def compute_minimizers(
    data: np.ndarray, window_size: int, ngram_size: int
) -> np.ndarray:
    """Return the minimum hash of the `ngram_size`-byte substrings in the window at each byte.

    Equal windows have equal minimizers, and adjacent windows usually do too (Schleimer et al.,
    "Winnowing", 2003).
    """
    words = np.ascontiguousarray(sliding_byte_values(data, "<u8", beyond=window_size))
    ngrams_per_window = window_size - ngram_size + 1
    hashes = np.zeros(len(data) + ngrams_per_window - 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += words[offset:][: len(hashes)] << 8 * max(offset + 8 - ngram_size, 0)
        hashes *= GOLDEN_GAMMA
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def merge_spans(origins: np.ndarray) -> np.ndarray:
    """Merge overlapping byte ranges and return their origins sorted by bundle and start."""
    if not len(origins):
        return origins
    _, bundles = np.unique(origins["bundle"], return_inverse=True)
    starts = bundles << 32 | origins["start"]
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(
        (starts + origins["size"])[order]
    )
    is_span_start = np.append(True, starts[1:] >= ends[:-1])
    merged = origins.take(order[is_span_start])
    merged["size"] = ends[np.append(is_span_start[1:], True)] - starts[is_span_start]
    return merged
