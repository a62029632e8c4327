"""Fixed-point solvers for `value = base + weighted sum of the neighbours' values` on a graph.

PageRank and the absorption probabilities of a Markov chain both have this form.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.operators.columns import array_constant, attach_scalar
from shopmill.operators.joins import lookup_join
from shopmill.operators.pieces import get_rows_per_chunk
from shopmill.sources.files import observe_metrics
from shopmill.sources.scratch import Workspace, materialise

MAX_STEPS = 10_000

# All steps in a pass share one query plan, so the edges are shuffled only once per pass.
_STEPS_PER_PASS = 8
_ACCELERATION_HISTORY_SIZE = 8
# Apply Anderson acceleration only if it is predicted to reduce the residual by this factor.
_ACCELERATION_THRESHOLD = 5
# Once at most this fraction of nodes is unconverged, solve them as a separate subgraph.
_ACTIVE_NODE_FRACTION = 0.05


def page_rank(edges: DataFrame, damping: float, tolerance: float = 1e-6) -> DataFrame:
    """Compute weighted PageRank from `(source, target, weight)` edges, which are read twice.

    Returns `node, weight_in, weight_out, score` once no score changes by more than the relative
    `tolerance` in a pass. Teleportation and dangling nodes both distribute rank uniformly, adding
    the same constant to every node. The iteration uses 1 for it and normalises scores at the end.
    """
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    nodes = materialise(
        endpoints.groupBy("node").agg(
            sum_or_zero(F.when(F.col("end") == "target", F.col("weight"))).alias(
                "weight_in"
            ),
            sum_or_zero(F.when(F.col("end") == "source", F.col("weight"))).alias(
                "weight_out"
            ),
            F.lit(1.0).alias("base"),
        )
    )
    transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    )
    transitions = transitions.withColumn(
        "weight", damping * F.col("weight") / F.col("weight_out")
    )
    # At the fixed point, rank mass lost equals mass added. Rescaling to enforce this before each
    # pass removes the slowest-decaying error component and saves about 75% of the steps.
    lost_mass = F.col("value") * F.when(F.col("weight_out") > 0, 1 - damping).otherwise(
        1.0
    )
    initial = nodes.withColumn("value", F.col("base"))
    values = _iterate(
        initial, transitions, tolerance, rescale=F.sum("base") / F.sum(lost_mass)
    )
    with_total = attach_scalar(values, values.agg(F.sum("value").alias("total")))
    return with_total.selectExpr(
        "node", "weight_in", "weight_out", "value / total AS score"
    )


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Solve for `(node, value)` from materialised `(node, base)` and `(source, target, weight)`.

    Each edge adds `weight` times its source's value to its target. Bases and weights must be
    non-negative. Plain iteration converges slowly on cycles that lose little mass, so self-loops
    are eliminated up front and each pass starts from the combination of recent iterates that
    minimises the residual (Anderson acceleration, 1965). Iteration stops once no value changes by
    more than `tolerance` times the maximum value.
    """
    is_self_loop = F.col("source") == F.col("target")
    self_loops = (
        edges.filter(is_self_loop).groupBy("target").agg(F.sum("weight").alias("stays"))
    )
    links = lookup_join(
        _add_self_loops(nodes, edges.filter(~is_self_loop)), self_loops, ["target"]
    )
    exit_weight = 1 - F.coalesce("stays", F.lit(0.0))
    rescaled = links.withColumns(
        {name: F.col(name) / exit_weight for name in ("weight", "base")}
    )
    checkpoints = Workspace(nodes.sparkSession)
    empty_array = F.array().cast("array<double>")
    state = nodes.select(
        "node", empty_array.alias("values"), empty_array.alias("changes")
    )
    mixing_weights = []
    products = np.zeros((_ACCELERATION_HISTORY_SIZE, _ACCELERATION_HISTORY_SIZE))
    residuals = [F.get("changes", lag) for lag in range(_ACCELERATION_HISTORY_SIZE)]
    value, residual = F.col("values")[0], residuals[0]
    with Workspace(nodes.sparkSession) as workspace:
        links = workspace.store(rescaled.drop("stays"))
        from_node = _source_join_condition(links)
        for pass_num in range(1, MAX_STEPS // _STEPS_PER_PASS):
            state, observation = observe_metrics(
                _run_accelerated_pass(links, from_node, state, mixing_weights),
                change=F.max(F.abs(residual)),
                largest=F.max(value),
                products=F.array(
                    *(F.sum(residual * previous) for previous in residuals)
                ),
            )
            state, metrics = checkpoints.supersede(state), observation.get
            if (
                not metrics["change"]
                or metrics["change"] <= tolerance * metrics["largest"]
            ):
                return state.select(
                    "node", F.greatest(value, F.lit(0.0)).alias("value")
                )
            products = np.roll(products, 1, axis=(0, 1))
            products[0] = products[:, 0] = [
                product or 0.0 for product in metrics["products"]
            ]
            mixing_weights = _solve_mixing_weights(products[:pass_num, :pass_num])
    raise ArithmeticError(f"No fixed point within {MAX_STEPS} steps.")


def _run_accelerated_pass(
    links: DataFrame, from_node: Column, state: DataFrame, mixing_weights: list[float]
) -> DataFrame:
    """Run a pass from a weighted sum of previous iterates.

    The new iterate is prepended to `values` and its residual to `changes`.
    """
    terms = F.zip_with(
        "values",
        array_constant(mixing_weights, "double"),
        lambda x, w: F.zeroifnull(x * w),
    )
    initial = state.withColumn(
        "start", F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    )
    updated = _one_pass(links, from_node, initial.selectExpr("node", "start AS value"))
    latest = {"values": F.col("value"), "changes": F.col("value") - F.col("start")}
    history_cols = (
        F.slice(F.array_prepend(name, value), 1, _ACCELERATION_HISTORY_SIZE).alias(name)
        for name, value in latest.items()
    )
    return initial.join(updated, "node").select("node", *history_cols)


def _solve_mixing_weights(products: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimise the norm of the combined residual.

    `products` is the Gram matrix of the residuals. Returns `[1.0]` if the gain is too small.
    """
    scales = np.diag(products) ** -0.5
    normalised = products * np.outer(scales, scales) + 1e-14 * np.eye(len(scales))
    weights = scales * np.linalg.solve(normalised, scales)
    weights /= weights.sum()
    should_accelerate = (
        _ACCELERATION_THRESHOLD**2 * (weights @ products @ weights) < products[0, 0]
    )
    return weights.tolist() if should_accelerate else [1.0]


def _iterate(
    nodes: DataFrame, edges: DataFrame, tolerance: float, rescale: Column
) -> DataFrame:
    """Iterate `value` to convergence, multiplying it by the `rescale` aggregate between passes.

    Large graphs almost always contain a few small, closed cycles that need over twice as many
    passes as the rest. These are solved separately, but only a full pass can confirm convergence.
    """
    is_active = F.abs(F.col("value") - F.col("earlier")) > tolerance * F.col("value")
    counts = {"nodes": F.count("*"), "moved": F.count_if(is_active)}
    checkpoints = Workspace(nodes.sparkSession)
    state = nodes
    node_cols = nodes.drop("value").columns
    (factor,) = state.agg(rescale).first()
    with Workspace(nodes.sparkSession) as workspace:
        links = workspace.store(_add_self_loops(nodes, edges))
        from_node = _source_join_condition(links)
        for _ in range(MAX_STEPS // _STEPS_PER_PASS):
            initial = state.select(
                *node_cols, (F.col("value") * factor).alias("earlier")
            )
            updated = _one_pass(
                links, from_node, initial.selectExpr("node", "earlier AS value")
            )
            state, observation = observe_metrics(
                initial.join(updated, "node"), factor=rescale, **counts
            )
            state, metrics = checkpoints.supersede(state), observation.get
            if not metrics["moved"]:
                return state
            factor = metrics["factor"]
            if metrics["moved"] <= _ACTIVE_NODE_FRACTION * metrics["nodes"]:
                solved = _solve_active_subgraph(
                    state.withColumn("moved", is_active), links, tolerance
                )
                merged = state.join(solved, "node", "left")
                value = F.coalesce("solved", "value").alias("value")
                state = checkpoints.supersede(merged.select(*node_cols, value))
                (factor,) = state.agg(rescale).first()
    raise ArithmeticError(f"No fixed point within {MAX_STEPS} steps.")


def _solve_active_subgraph(
    state: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Return `(node, solved)` for unconverged (`moved`) nodes, holding all other values fixed."""
    targets = state.filter("moved").selectExpr("node AS target")
    sources = state.selectExpr("node AS source", "value", "moved")
    with Workspace(state.sparkSession) as workspace:
        in_edges = lookup_join(links, workspace.store(targets), ["target"], "left_semi")
        in_edges = workspace.store(lookup_join(in_edges, sources, ["source"], "inner"))
        nodes = in_edges.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(base + if(moved, 0, weight * value)) AS base"),
            F.expr("max(value) FILTER (WHERE source = target) AS value"),
        )
        edges = in_edges.filter("moved AND weight > 0")
        solved = _iterate(workspace.store(nodes), edges, tolerance, rescale=F.lit(1.0))
    return solved.selectExpr("node", "value AS solved")


def _add_self_loops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop per node to carry its `base` value."""
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "base"
    )
    return self_loops.union(edges.selectExpr("source", "target", "weight", "0D"))


def _source_join_condition(links: DataFrame) -> Column:
    """Return the condition for joining each edge to its source node's value.

    Plain `=` reuses the previous aggregation's partitioning, so each step needs one shuffle.
    Null-safe equality adds a second shuffle but lets Spark split the skewed partitions of
    high-degree nodes; see `lookup_join`.
    """
    degrees = links.groupBy("source").count()
    hubs = degrees.filter(F.col("count") > get_rows_per_chunk(links.sparkSession))
    return (
        F.col("source") == F.col("node")
        if hubs.isEmpty()
        else F.equal_null("source", "node")
    )


def _one_pass(links: DataFrame, from_node: Column, values: DataFrame) -> DataFrame:
    # Filter explicitly: Spark would infer this for only some steps and reshuffle their edges.
    links = links.filter("source IS NOT NULL AND target IS NOT NULL")
    target = F.col("target").alias("node")
    new_value = F.expr("sum(base + weight * value) AS value")
    for _ in range(_STEPS_PER_PASS):
        # A shuffle hash join avoids sorting all edges or broadcasting at every step.
        values = (
            links.join(values.hint("shuffle_hash"), from_node)
            .groupBy(target)
            .agg(new_value)
        )
    return values
