"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
logarithmic in component size and the edge count never increases. Each step is a min aggregation
and a lookup join, so the neighbours of a high-degree node are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.operators.joins import lookup_join
from shopmill.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` component assignments for a two-column undirected edge list.

    The root is the minimum node in its component. Roots have no row of their own.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    checkpoints = Workspace(edges.sparkSession)
    links = checkpoints.store(links.filter("node != root").distinct())
    while not _is_star_forest(links):
        links = checkpoints.supersede(_small_star(_large_star(links)))
    return links


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = lookup_join(links, _get_min_neighbours(links), ["node"], "inner")
    upper_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        upper_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node has at most one root and no root has a parent."""
    endpoints = links.unpivot([], ["node", "root"], "role", "member")
    node_stats = endpoints.groupBy("member").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return node_stats.filter("has_root AND links > 1").isEmpty()
