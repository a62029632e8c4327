"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

A window as long as the item slides over each document one word at a time. Its SimHash, computed
over word bigrams, is looked up in a multi-index of item fingerprints, which returns all candidates
within a Hamming radius. Each candidate is verified by weighted containment: the exact fraction of
the item's shingles found in the window. Shingles shared by many items are down-weighted, so common
templates contribute little. Verbatim copies are always detected, regardless of case, whitespace and
punctuation. An edited or partial copy is detected if enough shingles remain and its fingerprint is
within the radius.

Items whose lengths differ by less than an eighth share a window size, and all their windows of that
size are indexed. The number of passes over a text is thus logarithmic in the longest item's length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import flatten_texts, batch_slices, shingle_hashes, word_hashes
from shopmill.llm.expressions import unique_column_name
from shopmill.llm.simhash import HammingIndex, SlidingSimHash
from shopmill.operators.joins import lookup_join
from shopmill.sources.filesystem import to_arrow_uri
from shopmill.sources.scratch import Workspace, create_scratch_dir

_LEAKS_TYPE = (
    "array<struct<item_id long, first_word long, n_words long, similarity double>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)
# Words are runs of letters and digits. The table handles ASCII separators and the regex the rest.
_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_FEATURE_WORDS = 2
_SIZE_BITS = 4
_BYTES_PER_BATCH = 512 * 1024
_WINDOWS_PER_BATCH = 16_384
_ITEMS_PER_BATCH = 256

_Item = tuple[int | None, str, dict[int, int]]


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings, and the number of benchmark bytes a task indexes at a time."""

    radius: int = 11
    shingle_words: int = 5
    threshold: float = 0.75
    block_bytes: int = 1024**2


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`: the best-matching window for each item it contains.

    A leak is `(item_id, first_word, n_words, similarity)`. Null texts and items without words
    never match, and an empty benchmark yields no leaks. An item shorter than a shingle counts as
    one shingle. Duplicate rows and null ids in either table get no special handling, and other
    columns are ignored.
    """
    return docs.select(
        F.col("doc_id").cast("long"), _leaks_column(benchmark, config).alias("leaks")
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving all columns unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated_df = docs.withColumn(leaks_col, _leaks_column(benchmark, config))
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _write_items(benchmark: DataFrame, config: MatchConfig) -> str:
    """Write the weighted items to shared storage, shortest first, and return the directory URI."""
    spark = benchmark.sparkSession
    path = f"{create_scratch_dir(spark)}/items"
    with Workspace(spark) as workspace:
        items = workspace.store(_weighted_items(benchmark, config.shingle_words))
        (total_bytes,) = items.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
        num_files = total_bytes // config.block_bytes + 1
        items.orderBy(F.length("text"), "text").coalesce(num_files).write.parquet(path)
    return to_arrow_uri(spark, path)


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and add `holders`, a map from shared shingles to document frequencies."""

    def extract_shingles(texts: pa.Array) -> pa.Array:
        words, offsets = _words(texts)
        counts = (
            _count_shingles(item, len(item), shingle_words)
            for item in np.split(words, offsets[1:-1])
        )
        return pa.array(map(list, counts), pa.list_(pa.int64()))

    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter("text != ''").distinct().withColumn("digest", F.md5("text"))
    shingle_col = F.explode(F.arrow_udf(extract_shingles, "array<long>")("text")).alias(
        "shingle"
    )
    shingles = items.select("digest", shingle_col).distinct()
    shared = lookup_join(
        shingles,
        shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    doc_freqs = F.map_from_entries(F.collect_list(F.struct("shingle", "count"))).alias(
        "holders"
    )
    return items.join(shared.groupBy("digest").agg(doc_freqs), "digest", "left").drop(
        "digest"
    )


def _read_items(items_uri: str) -> Iterator[_Item]:
    file_system, directory = fs.FileSystem.from_uri(items_uri)
    files = file_system.get_file_info(fs.FileSelector(directory))
    for path in sorted(file.path for file in files if file.extension == "parquet"):
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(_ITEMS_PER_BATCH, use_threads=False):
                for item in batch.to_pylist():
                    yield item["item_id"], item["text"], dict(item["holders"] or ())


def _blocks(items_uri: str, block_bytes: int) -> Iterator[list[_Item]]:
    """Yield the stored items in blocks of bounded size."""
    block, size = [], 0
    for item_id, text, doc_freqs in _read_items(items_uri):
        size += len(text.encode())
        if block and size > block_bytes:
            yield block
            block, size = [], len(text.encode())
        block.append((item_id, text, doc_freqs))
    if block:
        yield block


def _leaks_column(benchmark: DataFrame, config: MatchConfig) -> Column:
    """Match each batch of texts against every benchmark block, in one pass without a shuffle."""
    items_uri = _write_items(benchmark, config)

    def build_indexes() -> Iterator[_ItemIndex]:
        return (
            _ItemIndex(block, config)
            for block in _blocks(items_uri, config.block_bytes)
        )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache the index across batches only for a single block; several might not fit in memory.
        has_multiple_blocks = any(islice(_blocks(items_uri, config.block_bytes), 1, 2))
        cached_indexes = [] if has_multiple_blocks else list(build_indexes())
        for texts in batches:
            chunks = list(batch_slices(flatten_texts(texts)[1], _BYTES_PER_BATCH))
            leaks_by_row = [[] for _ in range(len(texts))]
            for index in build_indexes() if has_multiple_blocks else cached_indexes:
                for chunk in chunks:
                    for row_leaks, leaks in zip(
                        leaks_by_row[chunk], index.leaks(texts[chunk])
                    ):
                        row_leaks.extend(leaks)
            yield pa.array(leaks_by_row, _LEAKS_ARROW_TYPE)

    # Marked as non-deterministic only so that a filter on the result does not run the UDF twice.
    search_udf = F.arrow_udf(search, _LEAKS_TYPE).asNondeterministic()
    return F.sort_array(search_udf(F.make_valid_utf8("text")))


class _ItemIndex:
    """A fingerprint index over a block of benchmark items, keyed by window size."""

    def __init__(self, items: list[_Item], config: MatchConfig):
        self._matching = config
        self._ids, texts, self._holders = zip(*items)
        words, text_offsets = _words(pa.array(texts))
        self._words = np.split(words, text_offsets[1:-1])

        by_size = defaultdict(list)
        for item_idx, item_words in enumerate(self._words):
            if len(item_words):
                shift = max(len(item_words).bit_length() - _SIZE_BITS, 0)
                size = len(item_words) >> shift << shift
                (hashes,) = _fingerprints(item_words, [size])
                by_size[size].append(
                    (hashes, np.full(len(hashes), item_idx), np.arange(len(hashes)))
                )
        self._tables = {}
        for size, entries in by_size.items():
            hashes, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._tables[size] = (
                HammingIndex(hashes, config.radius),
                item_indices,
                offsets,
            )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best verified window per matching item for each text."""
        words, text_offsets = _words(texts)
        best_matches = [{} for _ in range(len(texts))]
        verified = set()
        for _, window_start, size, item_idx, offset in self._candidates(words):
            row = int(np.searchsorted(text_offsets, window_start, "right")) - 1
            start = max(window_start - offset, text_offsets[row])
            end = min(
                window_start - offset + len(self._words[item_idx]),
                text_offsets[row + 1],
            )
            *_, best_similarity = best_matches[row].get(item_idx, [0.0])
            if (
                window_start + size > end
                or best_similarity == 1
                or (item_idx, start, end) in verified
            ):
                continue
            verified.add((item_idx, start, end))
            similarity = self._similarity(item_idx, words[start:end])
            if similarity >= self._matching.threshold and similarity > best_similarity:
                best_matches[row][item_idx] = (
                    self._ids[item_idx],
                    start - text_offsets[row],
                    end - start,
                    similarity,
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[int, ...]]:
        """Yield the windows within the Hamming radius, nearest first within each chunk of words."""
        for chunk_start in range(
            0, len(words) if self._tables else 0, _WINDOWS_PER_BATCH
        ):
            yield from sorted(set(self._candidates_from(words, chunk_start)))

    def _candidates_from(
        self, words: np.ndarray, chunk_start: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield `(distance, start, size, item index, offset in item)`, possibly with duplicates."""
        chunk = words[
            chunk_start : chunk_start + _WINDOWS_PER_BATCH + max(self._tables) - 1
        ]
        for size, hashes in zip(self._tables, _fingerprints(chunk, list(self._tables))):
            index, item_indices, offsets = self._tables[size]
            for starts, hits, distances in index.search(hashes[:_WINDOWS_PER_BATCH]):
                sizes = np.full(len(starts), size)
                columns = (
                    distances,
                    chunk_start + starts,
                    sizes,
                    item_indices[hits],
                    offsets[hits],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        def sum_weights(shingles: Counter) -> float:
            get_doc_freq = self._holders[item_idx].get
            return math.fsum(
                n / (1 + math.log(get_doc_freq(shingle, 1)))
                for shingle, n in shingles.items()
            )

        item_shingles, window_shingles = (
            _count_shingles(
                words, len(self._words[item_idx]), self._matching.shingle_words
            )
            for words in (self._words[item_idx], window)
        )
        return sum_weights(item_shingles & window_shingles) / sum_weights(item_shingles)


def _count_shingles(words: np.ndarray, item_length: int, shingle_words: int) -> Counter:
    width = max(min(shingle_words, item_length), 1)
    return Counter(shingle_hashes(words, width).view(np.int64).tolist())


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return word_hashes(normalised, _TRANSLATION_TABLE)


def _fingerprints(words: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """Compute the SimHash of every sliding window, for each window size in words."""
    widths = [min(size, _FEATURE_WORDS) for size in sizes]
    hashers = {
        n: SlidingSimHash(shingle_hashes(words, n), max(sizes)) for n in set(widths)
    }
    return (
        hashers[width].windows(size - width + 1) for size, width in zip(sizes, widths)
    )
