"""Exact Jaccard similarity join on word shingles, using prefix trees.

Each document is represented by its set of five-word shingles, with ASCII letters lowercased. A
shorter text is a single shingle, and a text without words has none and matches nothing. Shingles
are compared by hash. Identical sets are deduplicated to their first row before the join.

By the prefix filter, similar sets share one of their rarest tokens. Each such token is assigned to
the block of the first set that contains it, so every similar pair shares a block, and a set is
replicated to a few blocks rather than one per token. Blocks are split into tiles of bounded size,
and each tile is joined using a prefix tree.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.arrays import run_offsets
from shopmill.llm.bundles import BUNDLE_BYTES
from shopmill.llm.corpus import document_key
from shopmill.llm.expressions import unique_column_name
from shopmill.llm.prefix_tree import PrefixTree
from shopmill.llm.shingle_sets import store_ordered_sets
from shopmill.operators.components import connected_components
from shopmill.operators.joins import lookup_join
from shopmill.session import get_shuffle_partitions
from shopmill.sources.scratch import Workspace, materialise

# Bit flags for a set's role in a tile: stored in the tree (build side), probe side, or both.
_STORED, _PROBE = 1, 2

_Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]
_Links = Iterator[tuple[int, int, int]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and batch sizes for the similarity join.

    Each side of a tile holds about `tile_sets` sets, or fewer if they exceed `tile_shingles`. Tile
    and bundle sizes never affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    tile_sets: int = 256
    tile_shingles: int = 500_000
    bundle_bytes: int = BUNDLE_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, group_rows, text_hash, is_first` for each row.

    `component_id` is the smallest id in the row's connected component, or null if all are null.
    `is_first` marks the document with that id, with ties broken by the smallest `text_hash`. Rows
    sharing an id are separate documents, repeated rows are duplicates, null text is treated as
    empty, and other columns are ignored. Pairs are not enumerated, so the cost of a near-duplicate
    group is linear in its size.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        with_roots = lookup_join(
            join.rows, join.components().toDF("set_id", "root"), ["set_id"]
        )
        rows = with_roots.withColumn("root", F.coalesce("root", "set_id"))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        groups = rows.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
        singletons = join.loners.withColumns(
            {"first": sort_key, "rows": F.lit(1).cast("long")}
        )
        grouped = lookup_join(rows, groups, ["root"], "inner").select(
            *singletons.columns
        )
        return materialise(
            grouped.unionByName(singletons).select(
                "doc_id",
                "n_shingles",
                F.col("first.doc_id").alias("component_id"),
                F.col("rows").alias("group_rows"),
                "text_hash",
                (sort_key == F.col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    key_col = unique_column_name(docs, "key")
    representatives = find_near_duplicate_groups(docs, similarity).filter("is_first")
    keys_to_keep = representatives.select(
        F.struct("doc_id", "text_hash").alias(key_col)
    ).distinct()
    deduplicated = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping from rows to sets.

    Each pair appears once as `(left, right, overlap)`. The mapping is `(doc_id, n_shingles, set_id)`;
    rows sharing a `set_id` are duplicates. Set ids are only meaningful within this result.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, similarity, workspace)
        rows = join.rows.unionByName(join.loners.withColumn("set_id", F.col("row")))
        return materialise(join.pairs()), materialise(
            rows.select("doc_id", "n_shingles", "set_id")
        )


class _SimilarityJoin:
    """A blocked self-join over the shingle sets of a corpus.

    `loners` holds the rows that cannot match any other; `rows` holds the rest with their `set_id`.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ):
        self._similarity = similarity
        self._workspace = workspace
        self._threshold = Fraction(str(similarity.threshold))
        ordered_sets = store_ordered_sets(
            docs,
            workspace,
            similarity.shingle_words,
            self._threshold,
            similarity.bundle_bytes,
        )
        metadata = ordered_sets.drop("prefix", "tokens")
        candidates = metadata.filter("digest IS NOT NULL")
        representatives = candidates.groupBy("digest").agg(F.min("row").alias("set_id"))
        self.loners = metadata.filter("digest IS NULL").drop("digest")
        self.rows = lookup_join(candidates, representatives, ["digest"], "inner").drop(
            "digest"
        )
        self._sets = ordered_sets.filter("tokens IS NOT NULL").withColumnRenamed(
            "row", "set_id"
        )
        self._members = self._blocks(representatives)

    def components(self) -> DataFrame:
        """Return `(node, root)` for each set connected to a set with a smaller id.

        An oversized block is randomly partitioned into tiles twice, which connects a near-duplicate
        group of any size. Only sets left outside its largest group are compared with all the rest.
        """
        seeds = F.sequence(F.lit(0), (F.col("across") > 1).cast("int"))
        random_tiles = self._members.withColumn("down", F.explode(seeds)).withColumns(
            {
                "across": _hash_partition("across", F.col("down")),
                "role": F.lit(_STORED | _PROBE),
                "node": F.col("set_id"),
            }
        )
        roots = connected_components(
            self._join_tiles(random_tiles, _spanning_links).drop("overlap")
        )

        labels = roots.toDF("set_id", "node")
        oversized = lookup_join(self._members.filter("across > 1"), labels, ["set_id"])
        oversized = oversized.withColumn("node", F.coalesce("node", "set_id"))
        groups = oversized.groupBy("block", "node").agg(F.sum("load").alias("load"))
        largest = F.max(F.struct("load", "node"))
        unresolved_blocks = groups.groupBy("block").agg(
            largest["node"].alias("largest"),
            self._parts(F.sum("load") - largest["load"], "down"),
        )
        unresolved_blocks = self._workspace.store(unresolved_blocks.filter("down > 0"))
        if unresolved_blocks.isEmpty():
            return roots
        members = lookup_join(oversized, unresolved_blocks, ["block"], "inner")
        tiles = _build_tile_grid(members, members.filter("node != largest"))
        links = self._join_tiles(tiles, _spanning_links).drop("overlap")
        return connected_components(links.union(roots))

    def pairs(self) -> DataFrame:
        """Return `(left, right, overlap)` for every pair of similar sets."""
        members = self._members.withColumns(
            {"down": F.col("across"), "node": F.col("set_id")}
        )
        tiles = _build_tile_grid(members, members).filter("down <= across")
        return self._join_tiles(tiles, _all_links).distinct()

    def _blocks(self, representatives: DataFrame) -> DataFrame:
        """Return `(block, set_id, load, across)`, where `across` is the block's partition count."""
        max_load = self._similarity.tile_shingles
        load = F.greatest("n_shingles", F.lit(max_load // self._similarity.tile_sets))
        prefixes = self._sets.select(
            "set_id",
            F.least(load, F.lit(max_load)).alias("load"),
            F.slice("tokens", 1, F.col("prefix").cast("int")).alias("token"),
        )
        deduplicated = prefixes.join(representatives, "set_id", "left_semi")
        postings = deduplicated.withColumn("token", F.explode("token"))
        token_blocks = postings.groupBy("token").agg(
            F.min("set_id").alias("block"), F.count("*").alias("sets")
        )
        assignments = lookup_join(
            postings, token_blocks.filter("sets > 1"), ["token"], "inner"
        )
        members = self._workspace.store(
            assignments.select("block", "set_id", "load").distinct()
        )
        partition_counts = members.groupBy("block").agg(
            self._parts(F.sum("load"), "across")
        )
        return lookup_join(members, partition_counts, ["block"], "inner")

    def _parts(self, load: Column, name: str) -> Column:
        return F.ceil(load / self._similarity.tile_shingles).cast("int").alias(name)

    def _join_tiles(
        self, tiles: DataFrame, emit_links: Callable[[np.ndarray, _Matches], _Links]
    ) -> DataFrame:
        """Join the sets within each tile. Small tiles are batched into a single Python call."""
        threshold = self._threshold
        tile_id = F.xxhash64("block", "down", "across").alias("tile")
        assignments = self._workspace.store(
            tiles.select(tile_id, "set_id", "node", "role", "load")
        )
        num_batches = (
            assignments.agg(F.sum("load")).first()[0] or 0
        ) // self._similarity.tile_shingles + 1
        sets = self._sets.select("set_id", "n_shingles", "tokens")
        batched = assignments.join(sets, "set_id").withColumn(
            "load", F.pmod("tile", F.lit(num_batches))
        )

        def join_batch(batch: pa.Table) -> pa.Table:
            links = [
                link
                for tile in _match_tiles(batch, threshold)
                for link in emit_links(*tile)
            ]
            columns = np.array(links, np.int64).reshape(-1, 3).T
            return pa.table(list(columns), names=["left", "right", "overlap"])

        repartitioned = batched.repartition(
            get_shuffle_partitions(tiles.sparkSession), "load"
        )
        return repartitioned.groupBy("load").applyInArrow(
            join_batch, "left long, right long, overlap long"
        )


def _hash_partition(num_partitions_col: str, seed: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "block", seed), num_partitions_col).cast("int")


def _build_tile_grid(stored: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign sets to tiles so that each probe shares a tile with every stored set in its block."""

    def replicate(
        sets: DataFrame, hash_axis: str, other_axis: str, role: int
    ) -> DataFrame:
        assigned = sets.withColumns(
            {hash_axis: _hash_partition(hash_axis, F.lit(0)), "role": F.lit(role)}
        )
        return assigned.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        )

    stored = replicate(stored, "across", "down", _STORED)
    probes = replicate(probes, "down", "across", _PROBE)
    return stored.unionByName(probes)


def _match_tiles(
    batch: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, _Matches]]:
    """For each tile, yield the node ids of its rows and the matches between those rows."""
    batch = batch.sort_by(
        [("tile", "ascending"), ("set_id", "ascending"), ("role", "ascending")]
    )
    tiles, nodes, roles, sizes = (
        batch[name].to_numpy() for name in ("tile", "node", "role", "n_shingles")
    )
    sets = batch["tokens"].to_numpy()

    def find_matches(start: int, end: int) -> _Matches:
        stored, probes = (
            np.flatnonzero(roles[start:end] & role) for role in (_STORED, _PROBE)
        )
        if len(stored):
            tree = PrefixTree(sets[start + stored], sizes[start + stored])
            matches = tree.matches(
                sets[start + probes], sizes[start + probes], threshold
            )
            yield from (
                (stored[src], probes[dsts], overlaps) for src, dsts, overlaps in matches
            )

    for start, end in pairwise(run_offsets(tiles)):
        yield nodes[start:end], find_matches(start, end)


def _spanning_links(nodes: np.ndarray, matches: _Matches) -> _Links:
    """Yield only the links that merge two components, so a tile emits fewer links than rows."""
    labels = nodes.copy()
    for src, dsts, overlaps in matches:
        disconnected = labels[dsts] != labels[src]
        for dst, overlap in zip(dsts[disconnected], overlaps[disconnected]):
            if labels[dst] != labels[src]:
                labels[labels == labels[dst]] = labels[src]
                yield nodes[src], nodes[dst], overlap


def _all_links(nodes: np.ndarray, matches: _Matches) -> _Links:
    for src, dsts, overlaps in matches:
        for dst_node, overlap in zip(nodes[dsts], overlaps):
            if dst_node != nodes[src]:
                yield min(nodes[src], dst_node), max(nodes[src], dst_node), overlap
