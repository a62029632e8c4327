"""Audit replicas of a WARC archive using Merkle trees.

Each file has its own tree. Leaves hash the records together with their offsets, and each internal
node hashes, in order, the children that start in its offset range. Ranges are aligned to powers of
the fan-out, so replicas hashed independently, at any time, have trees of the same shape. An audit
compares the roots and then reads only the children of nodes that differ. It never opens an archive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.llm.warc import read_extents
from shopmill.sources.files import write_table
from shopmill.sources.scratch import Workspace

# Number of offset bits spanned by a node at each level. A leaf starts at a single offset, and the
# root spans the whole file.
LEVEL_BITS = (0, 16, 22, 28, 63)

_NODE_SCHEMA = "file string, node long, hash binary"
_LEAF_SCHEMA = (
    f"{_NODE_SCHEMA}, length long, digest binary,"
    " sound boolean, record_id string, target_uri string"
)


@dataclass(frozen=True)
class MerkleTrees:
    """The Merkle trees of one replica, stored as one `(file, node, hash)` table per level."""

    spark: SparkSession
    location: str

    @classmethod
    def build(
        cls, spark: SparkSession, archive_path: str, location: str
    ) -> "MerkleTrees":
        """Read the archive once and write its trees. Existing trees are never overwritten."""
        extents = read_extents(spark, archive_path).withColumnRenamed("offset", "node")
        leaves = extents.withColumn(
            "hash", _hash("leaf", F.hex("node"), F.hex("digest"))
        )
        nodes = write_table(leaves, f"{location}/level=0", "error")
        for level in range(1, len(LEVEL_BITS)):
            children = F.sort_array(
                F.collect_list(F.struct("node", F.hex("hash").alias("hash")))
            )
            parents = nodes.groupBy("file", _parent(level - 1).alias("parent")).agg(
                _hash("node", children["hash"]).alias("hash")
            )
            level_nodes = parents.withColumnRenamed("parent", "node")
            nodes = write_table(level_nodes, f"{location}/level={level}", "error")
        return cls(spark, location)

    def level(self, level: int) -> DataFrame:
        """Read the nodes at the given level. Level 0 holds the leaves."""
        schema = _NODE_SCHEMA if level else _LEAF_SCHEMA
        return self.spark.read.schema(schema).parquet(f"{self.location}/level={level}")

    def roots(self) -> DataFrame:
        """Return each `file` with its hex-encoded `root` hash."""
        return self.level(len(LEVEL_BITS) - 1).select(
            "file", F.lower(F.hex("hash")).alias("root")
        )


def audit_replicas(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Diff two replicas, returning `file, side, offset, length, finding, record_id, target_uri`.

    Each row is a byte range on one `side` with no match at the same offset on the other:

    - `unreadable`: the bytes are not a valid record, so this side is corrupt.
    - `only_copy`: a valid record that is missing or corrupt in the other file. Use it for repair.
    - `altered`: both sides have a valid record with this id, but the contents differ.
    - `moved`: the other side has the same record at a different offset.

    Identical replicas, including empty ones, produce no rows. An empty file is treated as missing.
    """
    leaves = find_differing_leaves(primary, replica)
    record_key = F.when(F.col("sound"), F.coalesce("record_id", F.hex("digest")))
    keyed_leaves = leaves.withColumn("record", record_key)
    record_flags = (
        keyed_leaves.filter("sound")
        .groupBy("file", "record")
        .agg(
            (F.min("side") != F.max("side")).alias("on_both"),
            (F.min("digest") == F.max("digest")).alias("alike"),
        )
    )
    finding = (
        F.when(~F.col("sound"), "unreadable")
        .when(~F.col("on_both"), "only_copy")
        .when(F.col("alike"), "moved")
        .otherwise("altered")
    )
    return keyed_leaves.join(record_flags, ["file", "record"], "left").select(
        "file",
        "side",
        F.col("node").alias("offset"),
        "length",
        finding.alias("finding"),
        "record_id",
        "target_uri",
    )


def find_differing_leaves(primary: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Traverse mismatched nodes top-down and return the leaves present on only one `side`."""
    workspace = Workspace(primary.spark)
    mismatches = None
    for level in reversed(range(len(LEVEL_BITS))):
        sides = (
            trees.level(level).withColumn("side", F.lit(side))
            for side, trees in (("primary", primary), ("replica", replica))
        )
        nodes = DataFrame.union(*sides)
        if mismatches is not None:
            parents = mismatches.select("file", F.col("node").alias("parent"))
            nodes = nodes.withColumn("parent", _parent(level))
            nodes = nodes.join(parents, ["file", "parent"], "left_semi").drop("parent")
        replica_count = F.count("*").over(Window.partitionBy("file", "node", "hash"))
        unmatched = (
            nodes.withColumn("holders", replica_count)
            .filter("holders = 1")
            .drop("holders")
        )
        mismatches = workspace.supersede(unmatched)
        if mismatches.isEmpty():
            return primary.level(0).withColumn("side", F.lit("primary")).limit(0)
    return mismatches


def _parent(level: int) -> Column:
    return F.shiftright("node", LEVEL_BITS[level + 1] - LEVEL_BITS[level])


def _hash(node_type: str, *parts: Column) -> Column:
    """Hash `parts`, prefixed with `node_type` for domain separation of leaf and internal nodes."""
    return F.unhex(F.sha2(F.concat_ws(":", F.lit(node_type), *parts), 256))
