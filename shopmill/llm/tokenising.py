"""Batch text encoding with the `tokenizers` library."""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shopmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_texts,
    batch_slices,
    concat_ranges,
)

_MAX_CACHE_BYTES = 32 * 1024**2
_LINE_BYTES = 4096
_BYTES_PER_CALL = 64 * 1024

_LETTER = 1
_PRINTABLE = 2
_WORD_START = 4
_STOP = 8


def _classify_byte(byte: int) -> int:
    # These UTF-8 lead bytes never start a whitespace character.
    is_non_space_lead = 0xC3 <= byte <= 0xDF or byte >= 0xE4
    return (
        _LETTER * bytes([byte]).isalpha()
        | _PRINTABLE * (0x20 < byte < 0x7F)
        | _WORD_START * (bytes([byte]).isalnum() or is_non_space_lead)
        | _STOP * (byte in b".,")
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer encodes each match of its pre-tokenizer regex independently, so text can
    be split wherever that regex guarantees a boundary. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = flatten_texts(texts)
        if self._token_bytes is None:
            ids, counts = self._each(binary_array(data, offsets))
            return ids, lengths_to_offsets(counts)
        splits = _find_safe_splits(data)
        splits[offsets] = True
        splits = np.flatnonzero(splits)
        segments = binary_array(data, splits).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)
        codes = segments.indices.to_numpy()
        starts = self._bounds[cache_indices]
        counts = (self._bounds[cache_indices + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], counts)]
        return ids, lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]

    def _forget(self) -> None:
        self._pieces: list[pa.Array] = []
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, encoding and caching any misses."""
        if sum(cached.nbytes for cached in self._pieces) > _MAX_CACHE_BYTES:
            self._forget()
        positions = pc.index_in(pa.chunked_array(self._pieces, segments.type), segments)
        cache_indices = np.full(len(segments) + 1, -1)
        cache_indices[positions.fill_null(len(segments)).to_numpy()] = np.arange(
            len(positions)
        )
        cache_indices = cache_indices[:-1]

        data, offsets = flatten_texts(segments)
        is_word = _leading_space_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        for encode, mask in ((self._in_lines, is_word), (self._each, ~is_word)):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            self._pieces.append(segments.take(misses))
            ids, counts = encode(self._pieces[-1])
            cache_indices[misses] = len(self._bounds) - 1 + np.arange(len(misses))
            self._bounds = np.append(
                self._bounds, len(self._ids) + lengths_to_offsets(counts)[1:]
            )
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _each(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments separately and return the concatenated ids and per-segment counts."""
        counts = []

        def iter_token_ids() -> Iterator[list[int]]:
            for chunk in batch_slices(flatten_texts(segments)[1], _BYTES_PER_CALL):
                texts = [
                    segment.decode(errors="replace")
                    for segment in segments[chunk].to_pylist()
                ]
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                ):
                    counts.append(len(encoding))
                    yield encoding.ids

        return np.fromiter(chain.from_iterable(iter_token_ids()), np.uint32), np.array(
            counts, np.int64
        )

    def _in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_each`, but for space-prefixed words, which are safe to concatenate into lines."""
        data, offsets = flatten_texts(words)
        line_ends = [chunk.stop for chunk in batch_slices(offsets, _LINE_BYTES)]
        ids, _ = self._each(binary_array(data, offsets[[0, *line_ends]]))
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(char in vocab for char in ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        )
        and all(
            re.fullmatch(r"[\w<>|/\[\]]+", token.content, re.ASCII)
            for token in added.values()
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    byte_lengths[list(vocab.values())] = list(map(len, vocab))
    return byte_lengths


def _leading_space_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a word, with an extra element for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & (_classify_bytes(data)[1:] & _WORD_START > 0)
    return mask


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where splitting does not change the tokenization.

    It is safe to split before a word's leading space, a newline that follows a word, or a period
    or comma that follows a letter.
    """
    byte_classes = _classify_bytes(data)
    splits = _leading_space_mask(data)
    splits[1:-1] |= (data[1:] == ord("\n")) & (byte_classes[:-1] & _PRINTABLE > 0)
    splits[1:-1] |= (byte_classes[1:] & _STOP > 0) & (byte_classes[:-1] & _LETTER > 0)
    return splits
