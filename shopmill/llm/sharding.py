"""Range-partition documents into shards of nearly equal byte size, using histogram sort.

Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993). Each pass counts the
exact bytes between candidate boundaries over a table of keys and sizes, then refines the histogram
only where a splitter is too far from its target. The full rows are shuffled once, at the end.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.llm.corpus import text_or_empty
from shopmill.llm.expressions import count_at_most, int_divide, unique_column_name
from shopmill.operators.columns import array_constant
from shopmill.sources.scratch import Workspace

SHARDS = 40
# Maximum distance of a splitter from its target, as a fraction of one shard's bytes.
TOLERANCE = 0.001
RANGE_BYTES = 1024**3
RECORD_OVERHEAD = 16

_KEY_TYPE = "decimal(38,0)"
_TIE_BITS = 62
_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_CELL = 4
# Ranges within a shard only parallelise the sort, so they need not be closely balanced.
_RANGE_TOLERANCE = 0.25


@dataclass(frozen=True)
class _HistogramBin:
    """The minimum key, maximum key, byte size and count of the rows between two adjacent probes."""

    low: int
    high: int
    size: int
    rows: int


@dataclass(frozen=True, order=True)
class _Splitter:
    """The inclusive lower bound of a key range, and the number of rows with smaller keys."""

    key: int
    rows_below: int


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a record header."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def shard_documents(
    docs: DataFrame,
    n_shards: int = SHARDS,
    order: Column | None = None,
    tolerance: float = TOLERANCE,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the gapless position in the shard, to every row.

    Rows are sorted by the integer `order`, nulls first, and then by a hash of id and text. By
    default `order` is a hash of the text: document order is randomised, and equal texts stay
    adjacent except at shard boundaries. A shard larger than `range_bytes` is sorted in several
    ranges, so task size does not grow with the corpus.

    Every shard is within twice `tolerance` of the mean size, unless a boundary falls inside a
    document or a run of rows with equal order, id and text. These are never split: the splitter
    moves to their nearer end, which may leave a shard empty. A null text is treated as empty.
    Existing `shard` or `slot` columns are replaced, and empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    sort_key = _sort_key(F.xxhash64(text_or_empty()) if order is None else order)
    with Workspace(docs.sparkSession) as workspace:
        sizes = workspace.store(
            docs.select(sort_key.alias("key"), stored_size().alias("size"))
        )
        splitters = _find_splitters(sizes, n_shards, tolerance, range_bytes)

    n_ranges = len(splitters) + 1
    ranges_per_shard = max(n_ranges // n_shards, 1)
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "key_range")
    with_key = docs.withColumn(key_col, sort_key)
    with_range = with_key.withColumn(
        range_col, _bin_index(F.col(key_col), [splitter.key for splitter in splitters])
    )
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col))
    position_cols = {
        "shard": int_divide(F.col(range_col), ranges_per_shard).cast("int"),
        "slot": array_constant(first_slots, "long")[F.col(range_col)] + rank - 1,
    }
    return (
        with_range.repartitionById(n_ranges, F.col(range_col))
        .withColumns(position_cols)
        .drop(key_col, range_col)
    )


def _sort_key(order: Column) -> Column:
    """Pack `order` and a tie-breaker into one number, so a hot key can be split across ranges."""
    order_value = F.coalesce(order.cast("long"), F.lit(-(2**63))).cast(_KEY_TYPE)
    tie_breaker = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _TIE_BITS)
    return order_value * 2**_TIE_BITS + tie_breaker


def _find_splitters(
    sizes: DataFrame, n_shards: int, tolerance: float, range_bytes: int
) -> list[_Splitter]:
    """Find the splitters between all ranges, with the same number of ranges per shard."""
    bins = _compute_histogram(sizes, [])
    if not bins:
        return []
    total_bytes = bins[0].size
    ranges_per_shard = -(-total_bytes // (n_shards * range_bytes))
    n_ranges = n_shards * ranges_per_shard
    max_range_error = _RANGE_TOLERANCE * total_bytes / n_ranges
    max_shard_error = min(tolerance * total_bytes / n_shards, max_range_error)
    targets = [
        (
            total_bytes * n // n_ranges,
            max_range_error if n % ranges_per_shard else max_shard_error,
        )
        for n in range(1, n_ranges)
    ]
    while True:
        splitters, bins_to_refine = _nearest_splitters(bins, targets)
        if not bins_to_refine:
            return sorted(splitters)
        n_parts = max(_PROBES_PER_PASS // len(bins_to_refine), _MIN_PROBES_PER_CELL)
        probes = {splitter.key for splitter in splitters}
        for bin_ in bins_to_refine:
            width = bin_.high + 1 - bin_.low
            probes.update(
                bin_.low + width * part // n_parts for part in range(n_parts + 1)
            )
        bins = _compute_histogram(
            sizes, sorted(probes | _enclosing_bin_edges(bins, targets))
        )


def _nearest_splitters(
    bins: list[_HistogramBin], targets: list[tuple[int, float]]
) -> tuple[list[_Splitter], set[_HistogramBin]]:
    """Return a splitter at the bin edge nearest each target, and the bins that need refining."""
    bytes_below = list(accumulate((bin_.size for bin_ in bins), initial=0))
    rows_below = list(accumulate((bin_.rows for bin_ in bins), initial=0))
    edges = [*(bin_.low for bin_ in bins), bins[-1].high + 1]
    splitters, bins_to_refine = [], set()
    for target, max_error in targets:
        index = bisect_right(bytes_below, target) - 1
        error, edge = min(
            (abs(bytes_below[edge] - target), edge) for edge in (index, index + 1)
        )
        splitters.append(_Splitter(edges[edge], rows_below[edge]))
        if error > max_error and bins[index].low < bins[index].high:
            bins_to_refine.add(bins[index])
    return splitters, bins_to_refine


def _enclosing_bin_edges(
    bins: list[_HistogramBin], targets: list[tuple[int, float]]
) -> set[int]:
    """Return both edges of each bin containing a target, so the next pass preserves progress."""
    cumulative_bytes = list(accumulate(bin_.size for bin_ in bins))
    enclosing_bins = (
        bins[bisect_right(cumulative_bytes, target)] for target, _ in targets
    )
    return {edge for bin_ in enclosing_bins for edge in (bin_.low, bin_.high + 1)}


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. The driver collects at most one row per bin."""
    bin_stats = sizes.groupBy(_bin_index(F.col("key"), probes).alias("cell")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return [
        _HistogramBin(*map(int, stats)) for _, *stats in sorted(bin_stats.collect())
    ]


def _bin_index(key: Column, probes: list[int]) -> Column:
    return count_at_most(array_constant(probes, _KEY_TYPE), len(probes), key)
