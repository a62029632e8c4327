"""NumPy helpers for processing a batch of texts as a single byte array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their `len(texts) + 1` offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `values` between `offsets`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices that batch consecutive segments up to a total length of `max_size`.

    An oversized segment gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def sliding_byte_values(data: np.ndarray, dtype: str, beyond: int = 0) -> np.ndarray:
    """Read a `dtype` value at every byte offset and `beyond` extra ones, zero-padding the end."""
    padded = np.concatenate(
        [data, np.zeros(np.dtype(dtype).itemsize + beyond, np.uint8)]
    )
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and each text's offsets into those hashes.

    Bytes are first mapped through `translation_table`. Those mapped to a space delimit words.
    """
    raw, offsets = flatten_texts(texts)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1

    chunk_counts = (ends - starts + 7) >> 3
    remaining_bytes = np.repeat(ends - starts, chunk_counts) - 8 * concat_ranges(
        0, chunk_counts
    )
    values = sliding_byte_values(data, "<u8")[
        np.repeat(ends, chunk_counts) - remaining_bytes
    ]
    values <<= (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)]), np.searchsorted(
        starts, offsets
    )


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of `width` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + words[offset : offset + count]
    return mix64(hashes)
