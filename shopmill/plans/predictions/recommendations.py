"""Item-to-item recommendations based on each account's sequence of product interactions.

Each account contributes edges between the products it interacted with. An edge's weight halves
with each extra step of minimum distance between the two products in the account's sequence. An
unseen product's score is its highest edge score from any product in the account's history, or its
popularity prior if that is higher. The exact top-k is found without scoring every edge: each
product's edges are ranked, and those beyond the first k are read only if the next edge matches or
beats the account's current k-th best score.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmill.event_types import CART_ADD, PRODUCT_VIEW
from shopmill.functions.dates import time_bucket, utc_literal
from shopmill.operators.joins import lookup_join
from shopmill.operators.keyed import top_per_key
from shopmill.operators.positions import number_rows
from shopmill.operators.timeline import (
    SLOT_WIDTH,
    RunningAggregate,
    with_running_aggregates,
)
from shopmill.plans.behaviour.visits import filter_product_actions
from shopmill.plans.customers.accounts import filter_account_events
from shopmill.plans.predictions import Prediction
from shopmill.sources.scratch import Workspace, materialise

# Popularity is scored like an edge from a product every account has seen, scaled by this weight.
POPULARITY_WEIGHT = 0.15

_USER_PRODUCT_KEYS = ["user_key", "product_key"]
# Beyond this distance, weights are at most 2**-63 and are lost to double-precision rounding when
# added to a one-step weight.
_MAX_STEP_DISTANCE = 63


def recommend_products(
    events: DataFrame,
    cutoff: datetime,
    top_k: int = 10,
    popularity_weight: float = POPULARITY_WEIGHT,
) -> Prediction:
    """Recommend `top_k` unseen products to each account with an interaction before `cutoff`.

    The metrics are the hit rates of the recommendations and of a popularity baseline, measured
    over accounts that interacted with a previously unseen product at or after the cutoff.
    """
    actions = filter_account_events(
        filter_product_actions(events, PRODUCT_VIEW, CART_ADD)
    )
    is_before_cutoff = F.col("time_stamp") < utc_literal(cutoff)
    with Workspace(events.sparkSession) as workspace:
        interactions = workspace.store(
            actions.select(*_USER_PRODUCT_KEYS, "time_stamp").distinct()
        )
        train_interactions = interactions.filter(is_before_cutoff)
        history = workspace.store(
            train_interactions.select(*_USER_PRODUCT_KEYS).distinct()
        )
        accounts = history.groupBy("user_key").agg(F.count("*").alias("seen"))
        user_counts = history.groupBy("product_key").agg(F.count("*").alias("audience"))
        with_sort_key = user_counts.withColumn("obscurity", -F.col("audience"))
        popularity, _ = number_rows(
            with_sort_key, ["obscurity", "product_key"], "place"
        )

        # Fetch one extra candidate per seen product, so `top_k` remain after excluding them.
        candidate_ranks = accounts.select(
            "user_key", _each(1, F.col("seen") + top_k).alias("place")
        )
        prior = F.col("audience") * popularity_weight / math.sqrt(accounts.count() or 1)
        popular = _exclude_seen_products(
            lookup_join(candidate_ranks, popularity, ["place"], "inner"), history
        )
        popular = workspace.store(
            popular.select(*_USER_PRODUCT_KEYS, "place", prior.alias("score"))
        )
        indexed_interactions = workspace.store(_index_interactions(train_interactions))
        edges = workspace.store(_rank_edges(indexed_interactions, popularity))
        recommendations = materialise(
            _select_top_recommendations(
                history, accounts, edges, popular, top_k, workspace
            )
        )

        holdout = _exclude_seen_products(
            interactions.filter(~is_before_cutoff), history
        )
        holdout = lookup_join(holdout, popularity, ["product_key"], "left_semi")
        holdout = lookup_join(holdout, accounts, ["user_key"], "left_semi")
        baseline = top_per_key(popular, ["user_key"], ["place"], top_k, "offer_rank")
        return Prediction(
            recommendations,
            _compute_hit_rates(
                holdout, hit_rate=recommendations, popular_hit_rate=baseline
            ),
        )


def _index_interactions(interactions: DataFrame) -> DataFrame:
    indexed = with_running_aggregates(
        interactions,
        ["user_key"],
        time_bucket(F.col("time_stamp"), SLOT_WIDTH),
        ["time_stamp", "product_key"],
        step=RunningAggregate(F.sum, F.lit(1)),
    )
    return indexed.select(*_USER_PRODUCT_KEYS, F.zeroifnull("step").alias("step"))


def _compute_edge_weights(indexed_interactions: DataFrame) -> DataFrame:
    """Return `(origin, product_key, weight)` edges. Cost is linear in an account's interactions."""
    bucket = F.floor(F.col("step") / _MAX_STEP_DISTANCE)
    origins = indexed_interactions.withColumn(
        "stretch", F.explode(F.array(bucket, bucket + 1))
    )
    origins = origins.withColumnsRenamed({"product_key": "origin", "step": "start"})
    pairs = origins.join(
        indexed_interactions.withColumn("stretch", bucket), ["user_key", "stretch"]
    )
    distance = F.col("step") - F.col("start")
    endpoints = ["origin", "product_key"]
    transitions = pairs.filter(distance.between(1, _MAX_STEP_DISTANCE)).filter(
        "origin != product_key"
    )
    per_user_pair = transitions.groupBy(
        "user_key",
        F.least(*endpoints).alias("low"),
        F.greatest(*endpoints).alias("high"),
    )
    min_distances = per_user_pair.agg(F.min(distance).cast("int").alias("apart"))
    # Integer sums are order-independent, which keeps tie-breaking deterministic across runs.
    scaled_weight = F.expr(f"shiftleft(1L, {_MAX_STEP_DISTANCE} - apart)").cast(
        "decimal(38, 0)"
    )
    weight = F.sum(scaled_weight).cast("double") / 2.0 ** (_MAX_STEP_DISTANCE - 1)
    edges = min_distances.groupBy("low", "high").agg(weight.alias("weight"))
    return edges.selectExpr(
        "stack(2, low, high, high, low) AS (origin, product_key)", "weight"
    )


def _rank_edges(indexed_interactions: DataFrame, popularity: DataFrame) -> DataFrame:
    """Rank each product's edges by score, returning `(origin, rank, product_key, place, score)`."""
    edges = _compute_edge_weights(indexed_interactions)
    with_popularity_rank = lookup_join(
        edges, popularity.select("product_key", "place"), ["product_key"]
    )
    with_user_count = lookup_join(
        with_popularity_rank,
        popularity.selectExpr("product_key AS origin", "audience"),
        ["origin"],
    )
    # Down-weight popular origins, which say less about an account's preferences than niche ones.
    score = F.col("weight") / F.sqrt(F.col("audience") + 1)
    rank = F.row_number().over(
        Window.partitionBy("origin").orderBy(score.desc(), "place")
    )
    return with_user_count.select(
        "origin", rank.alias("rank"), "product_key", "place", score.alias("score")
    )


def _select_top_recommendations(
    history: DataFrame,
    accounts: DataFrame,
    edges: DataFrame,
    popular: DataFrame,
    top_k: int,
    workspace: Workspace,
) -> DataFrame:
    def merge_top_k(current: DataFrame, origins: DataFrame, ranks: Column) -> DataFrame:
        neighbours = lookup_join(
            origins.withColumn("rank", ranks), edges, ["origin", "rank"], "inner"
        )
        candidates = (
            _exclude_seen_products(neighbours, history)
            .select(popular.columns)
            .union(current.select(popular.columns))
        )
        scores = candidates.groupBy(*_USER_PRODUCT_KEYS, "place").agg(
            F.max("score").alias("score")
        )
        return top_per_key(
            scores, ["user_key"], [F.desc("score"), "place"], top_k, "offer_rank"
        )

    origins = history.withColumnRenamed("product_key", "origin")
    first_pass = workspace.store(merge_top_k(popular, origins, _each(1, F.lit(top_k))))
    thresholds = first_pass.filter(F.col("offer_rank") == top_k).selectExpr(
        "user_key", "score AS to_beat"
    )
    next_edges = edges.filter(F.col("rank") == top_k + 1).select("origin", "score")
    with_next_score = lookup_join(origins, next_edges, ["origin"], "inner")
    origins_to_expand = lookup_join(
        with_next_score, thresholds.join(accounts, "user_key"), ["user_key"], "inner"
    )
    origins_to_expand = origins_to_expand.filter("score >= to_beat").drop("score")
    recommendations = merge_top_k(
        first_pass, origins_to_expand, _each(top_k + 1, F.col("seen") + top_k)
    )
    return recommendations.select("user_key", "offer_rank", "product_key", "score")


def _each(first: int, last: Column) -> Column:
    return F.explode(F.sequence(F.lit(first), last))


def _exclude_seen_products(df: DataFrame, history: DataFrame) -> DataFrame:
    return df.join(history, _USER_PRODUCT_KEYS, "left_anti")


def _compute_hit_rates(
    holdout: DataFrame, **recommendations_by_metric: DataFrame
) -> dict[str, float | None]:
    for name, recommendations in recommendations_by_metric.items():
        hits = recommendations.select(*_USER_PRODUCT_KEYS, F.lit(1).alias(name))
        holdout = holdout.join(hits, _USER_PRODUCT_KEYS, "left")
    user_hits = holdout.groupBy("user_key").agg(
        *(F.max(name).alias(name) for name in recommendations_by_metric)
    )
    hit_rates = (
        F.avg(F.zeroifnull(name)).alias(name) for name in recommendations_by_metric
    )
    return user_hits.agg(F.count("*").alias("test_users"), *hit_rates).first().asDict()
