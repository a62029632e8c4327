"""Elias-Fano encoding of sorted integers, with a select index for random access.

Each value's low bits are stored verbatim and its high bits in unary: value `i` sets bit
`high + i`. This takes at most `2 + log2(range / count)` bits per value. The select index stores the
number of set bits before each block of the unary bit vector, adding at most 0.2 bits per value.
"""

import struct
from dataclasses import dataclass

import numpy as np

from shopmill.llm.arrays import lengths_to_offsets

# Value count, minimum value, low bits per value, and number of blocks in the unary bit vector.
_HEADER = "<IqBI"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of fewer than 2**32 signed 64-bit integers."""

    count: int
    least: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a sorted array of integers. Duplicates are allowed."""
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The values must not descend.")
        count = len(values)
        min_value = int(values[0]) if len(values) else 0
        offsets = (values - min_value).view(np.uint64)
        low_bits = max(
            (int(offsets.max(initial=0)) // max(count, 1)).bit_length() - 1, 0
        )
        bits = np.unpackbits(offsets.astype("<u8").view(np.uint8), bitorder="little")
        lows = np.packbits(bits.reshape(count, 64)[:, :low_bits], bitorder="little")
        one_positions = (offsets >> low_bits).astype(np.int64) + np.arange(count)
        unary = np.zeros(
            (one_positions.max(initial=0) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
        )
        unary.flat[one_positions] = True
        blocks = np.packbits(unary, axis=1, bitorder="little").view("<u8")
        return cls(
            count,
            min_value,
            low_bits,
            lows,
            blocks,
            lengths_to_offsets(unary.sum(1))[:-1].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Load the output of `to_bytes` without decoding the values."""
        count, min_value, low_bits, num_blocks = struct.unpack_from(_HEADER, data)
        body = memoryview(data)[struct.calcsize(_HEADER) :]
        blocks = np.frombuffer(body, "<u8", num_blocks * _BLOCK_WORDS)
        ones_before = np.frombuffer(body, "<u4", num_blocks, blocks.nbytes)
        lows = np.frombuffer(body, np.uint8)[blocks.nbytes + ones_before.nbytes :]
        return cls(
            count,
            min_value,
            low_bits,
            lows,
            blocks.reshape(num_blocks, -1),
            ones_before,
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, unary bit vector, select index and low bits, in that order."""
        header = struct.pack(
            _HEADER, self.count, self.least, self.low_bits, len(self.blocks)
        )
        return (
            header
            + self.blocks.tobytes()
            + self.ones_before.tobytes()
            + self.lows.tobytes()
        )

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"The sequence has {self.count} values.")
        offsets = (self._select(indexes) - indexes).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            positions = indexes * self.low_bits + bit
            offsets |= (self.lows[positions >> 3] >> (positions & 7) & 1).astype(
                np.uint64
            ) << bit
        return offsets.view(np.int64) + self.least

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank: find its block and word, then binary search the word."""
        block = np.searchsorted(self.ones_before, ranks.astype("<u4"), "right") - 1
        words = self.blocks[block]
        ranks = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skipped = popcounts.cumsum(1) <= ranks[:, None]
        word = words[np.arange(len(words)), skipped.sum(1)]
        ranks = ranks - (popcounts * skipped).sum(1)
        positions = block * _BLOCK_BITS + skipped.sum(1) * 64
        for half in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & np.uint64(2**half - 1))
            in_upper = lower_count <= ranks
            word = np.where(in_upper, word >> half, word)
            ranks = ranks - lower_count * in_upper
            positions += half * in_upper
        return positions
