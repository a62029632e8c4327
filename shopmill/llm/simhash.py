"""SimHash fingerprints of sliding windows, and an exact search by Hamming distance."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from shopmill.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges

_BLOCKS, _BLOCK_BITS = 4, 16
# Offset of each block's values in a lookup table shared by all blocks.
_BLOCK_STARTS = np.arange(_BLOCKS)[:, None] << _BLOCK_BITS
_CANDIDATES_PER_BATCH = 1_000_000


class SlidingSimHash:
    """Computes the SimHash of any window from per-bit prefix sums over feature hashes.

    Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). The 64 counters of
    ones minus zeros are bit-sliced: a bit plane holds one bit of each, so a single word operation
    updates them all. They may wrap around, as only their differences matter.
    """

    def __init__(self, features: np.ndarray, max_window_size: int):
        self._planes = np.zeros(
            (max_window_size.bit_length() + 1, len(features) + 1), np.uint64
        )
        flips = ~np.zeros_like(features)
        for plane in self._planes:
            np.bitwise_xor.accumulate(flips, out=plane[1:])
            flips &= plane[1:] ^ features

    def windows(self, size: int) -> np.ndarray:
        """Return the SimHash, or bitwise majority, of each window of `size` features.

        Each bit is the sign bit of its counter before the window minus its counter after it.
        """
        *value_planes, sign_plane = self._planes[: size.bit_length() + 1]
        borrow = np.zeros_like(sign_plane[size:])
        for plane in value_planes:
            before, after = plane[:-size], plane[size:]
            borrow_flips = before ^ after
            borrow_flips &= after ^ borrow
            borrow ^= borrow_flips
        return sign_plane[:-size] ^ sign_plane[size:] ^ borrow


class HammingIndex:
    """Finds every stored fingerprint within a Hamming radius of a query.

    Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints
    within the radius differ by at most a quarter of it in one of their four blocks, so each block
    is indexed under all values within that distance. A query is pruned if the distances from its
    blocks to the nearest stored blocks sum to more than the radius, which never drops a match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._nearest = [_nearest_distances(values) for values in _blocks(fingerprints)]
        # By the pigeonhole principle, only the first `radius % _BLOCKS + 1` blocks need the full
        # per-block radius. The rest need one bit less.
        keys = np.hstack(
            [
                block_keys[:, None] ^ _flip_masks((radius - block) // _BLOCKS)
                for block, block_keys in enumerate(
                    _blocks(fingerprints) + _BLOCK_STARTS
                )
            ]
        )
        self._entries = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)
        counts = np.bincount(keys.ravel(), minlength=_BLOCKS << _BLOCK_BITS)
        self._filled = counts > 0
        self._bounds = lengths_to_offsets(counts).astype(np.int32)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of query indexes, stored indexes and distances. Pairs may be duplicated."""
        lower_bounds = sum(map(np.take, self._nearest, _blocks(queries)))
        candidate_queries = np.flatnonzero(lower_bounds <= self._radius)
        keys = (_blocks(queries[candidate_queries]) + _BLOCK_STARTS).T.ravel()
        hits = np.flatnonzero(self._filled[keys])
        hit_queries = candidate_queries[hits // _BLOCKS]
        starts = self._bounds[keys[hits]]
        counts = self._bounds[keys[hits] + 1] - starts
        for batch in batch_slices(lengths_to_offsets(counts), _CANDIDATES_PER_BATCH):
            query_indexes = np.repeat(hit_queries[batch], counts[batch])
            stored_indexes = self._entries[concat_ranges(starts[batch], counts[batch])]
            distances = np.bitwise_count(
                queries[query_indexes] ^ self._fingerprints[stored_indexes]
            )
            if (is_match := distances <= self._radius).any():
                yield query_indexes[is_match], stored_indexes[is_match], distances[
                    is_match
                ]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _nearest_distances(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from each possible block value to any of `values`."""
    distances = np.full((256, 256), _BLOCK_BITS, np.uint8)
    distances.flat[values] = 0
    for _ in range(distances.ndim):
        for bit in range(8):
            distances = np.minimum(
                distances, distances[np.arange(256) ^ (1 << bit)] + 1
            )
        distances = distances.T.copy()
    return distances.ravel()


def _flip_masks(max_bits: int) -> np.ndarray:
    bit_combinations = (
        bits
        for n in range(max_bits + 1)
        for bits in combinations(range(_BLOCK_BITS), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint16
    )
