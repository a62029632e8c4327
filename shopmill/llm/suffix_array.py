"""Suffix arrays and longest common prefix (LCP) arrays for a single shard of bytes."""

import numpy as np

from shopmill.llm.arrays import sliding_byte_values

# Bits per position or rank, chosen so that three of them fit in one 64-bit sort key.
_BITS = 21
_INITIAL_PREFIX_BYTES = 5
MAX_BYTES = 2**_BITS - _INITIAL_PREFIX_BYTES

_LANES = 8192


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that share their first `depth`
    bytes form a group, whose rank is its start position in the sorted order. Sorting a group by
    the ranks `depth` bytes ahead doubles the depth. A suffix in a singleton group is in its final
    position and is skipped in later passes.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes.")
    # Reserve the lowest ranks for sentinel positions past the end, the furthest first.
    rank = np.empty(size + _INITIAL_PREFIX_BYTES, np.int32)
    rank[size:] = np.arange(_INITIAL_PREFIX_BYTES)[::-1]
    order = np.empty(size + _INITIAL_PREFIX_BYTES, np.int64)
    positions = np.arange(_INITIAL_PREFIX_BYTES, size + _INITIAL_PREFIX_BYTES)

    keys = (sliding_byte_values(data, ">u8") >> (64 - 8 * _INITIAL_PREFIX_BYTES)).view(
        np.int64
    )
    suffixes = np.arange(size)
    depth = _INITIAL_PREFIX_BYTES
    while len(keys):
        keys <<= _BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (2**_BITS - 1)
        keys >>= _BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(positions * is_group_start[:-1])
        order[positions], rank[suffixes] = suffixes, group_ranks

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << _BITS | rank[depth:][suffixes]
        depth *= 2
    return order[_INITIAL_PREFIX_BYTES:]


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, up to `limit` bytes.

    Kasai et al., "Linear-Time Longest-Common-Prefix Computation" (2001): in text order, the LCP
    drops by at most one from one suffix to the next, so comparison resumes there. The text is
    split into lanes, which all advance in one vectorised step.
    """
    size = len(data)
    predecessors = np.empty(size, np.int64)
    predecessors[order[1:]], predecessors[order[:1]] = order[:-1], size
    words = sliding_byte_values(data, "<u8", beyond=limit)
    lcp = np.empty(size, np.min_scalar_type(limit))
    # An odd stride keeps the lanes from competing for the same cache lines.
    stride = size // _LANES | 1
    match_lengths = np.zeros(-(-size // stride), np.int64)
    for step in range(stride):
        starts = np.arange(step, size, stride)
        prev_starts = predecessors[step::stride].copy()
        match_lengths = np.maximum(match_lengths[: len(starts)] - 1, 0)
        matched_bytes = _count_common_prefix_bytes(
            words[starts + match_lengths], words[prev_starts + match_lengths]
        )
        match_lengths += matched_bytes
        active_lanes = np.flatnonzero((matched_bytes == 8) & (match_lengths < limit))
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            matched_bytes = _count_common_prefix_bytes(
                words[starts[active_lanes] + offsets],
                words[prev_starts[active_lanes] + offsets],
            )
            match_lengths[active_lanes] += matched_bytes
            active_lanes = active_lanes[
                (matched_bytes == 8) & (match_lengths[active_lanes] < limit)
            ]
        match_lengths = np.minimum(
            match_lengths, np.minimum(size - np.maximum(starts, prev_starts), limit)
        )
        lcp[step::stride] = match_lengths
    return lcp[order]


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count matching leading bytes of little-endian words from the trailing zeros of their XOR."""
    difference = left ^ right
    return np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
