"""Test model quality on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from math import fsum, sqrt

import pytest
from pyspark.sql import functions as F

from shopmill.functions.dates import utc_literal
from shopmill.functions.sql import as_integer
from shopmill.plans.behaviour.sql import EVENTS, EVENTS_IN_SESSIONS, STOREFRONT_EVENTS
from shopmill.plans.predictions import (
    forecast,
    gender,
    propensity,
    queries,
    recommendations,
)
from shopmill.plans.predictions.queries import FIRST_FORECAST_DAY, TRAINING_CUTOFF
from shopmill.plans.warehouse.queries import derive_products
from shopmill.plans.warehouse.sql import DIM_PRODUCTS
from shopmill.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.plain_json import group_by
from tests.support.tables import make_event, make_dataframe


def split_interactions_at_cutoff(data_dir):
    """Return each user's train (before the cutoff) and test (at or after it) product sets."""
    statement = f"""
        SELECT {as_integer("user_id_db")} AS user_key, product_key, time_stamp FROM ({EVENTS})
        WHERE collection IN ('view_product_detail', 'add_to_cart_action')
            AND user_key IS NOT NULL AND product_key IS NOT NULL AND time_stamp IS NOT NULL
    """
    train, test = defaultdict(set), defaultdict(set)
    for row in fetch_sql_rows(data_dir, statement):
        split = train if row["time_stamp"] < TRAINING_CUTOFF else test
        split[row["user_key"]].add(row["product_key"])
    return train, test


def test_recommends_up_to_ten_unseen_products_per_user(spark, data_dir):
    train, _ = split_interactions_at_cutoff(data_dir)
    known_products = set().union(*train.values())
    recs_by_user = group_by(
        collect_rows(queries.product_recommendations(spark, data_dir)), "user_key"
    )
    assert {user for (user,) in recs_by_user} <= set(train)
    for user, seen in train.items():
        ranked = sorted(recs_by_user[user,], key=lambda rec: rec["offer_rank"])
        recommended = {rec["product_key"] for rec in ranked}
        scores = [rec["score"] for rec in ranked]
        assert recommended <= known_products - seen
        assert len(recommended) == min(10, len(known_products - seen))
        assert [rec["offer_rank"] for rec in ranked] == list(
            range(1, len(recommended) + 1)
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    train, test = split_interactions_at_cutoff(large_sample_dir)
    user_counts = Counter(product for seen in train.values() for product in seen)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    relevant = {
        user: (test[user] & user_counts.keys()) - seen for user, seen in train.items()
    }
    relevant = {user: products for user, products in relevant.items() if products}

    events = read_table(spark, large_sample_dir, "shop_events")
    prediction = recommendations.recommend_products(events, TRAINING_CUTOFF)
    recs_by_user = group_by(collect_rows(prediction.rows), "user_key")

    def hit_rate(recommend):
        return sum(
            bool(relevant[user] & set(recommend(user))) for user in relevant
        ) / len(relevant)

    model_hit_rate = hit_rate(
        lambda user: [rec["product_key"] for rec in recs_by_user[user,]]
    )
    baseline_hit_rate = hit_rate(
        lambda user: [key for key in popular if key not in train[user]][:10]
    )
    assert model_hit_rate >= baseline_hit_rate + 0.05
    assert prediction.metrics == pytest.approx(
        {
            "test_users": len(relevant),
            "hit_rate": model_hit_rate,
            "popular_hit_rate": baseline_hit_rate,
        }
    )


def test_recommendations_ignore_events_after_the_cutoff(spark, sample_dir):
    events = read_table(spark, sample_dir, "shop_events")
    train_events = events.where(F.col("time_stamp") < utc_literal(TRAINING_CUTOFF))
    train_only_prediction = recommendations.recommend_products(
        train_events, TRAINING_CUTOFF
    )
    assert_rows(
        queries.product_recommendations(spark, sample_dir),
        collect_rows(train_only_prediction.rows),
    )


def test_scores_post_cutoff_sessions_without_early_purchase(spark, data_dir):
    statement = f"""
        SELECT ip, min(time_stamp) AS session_start,
            count(*) FILTER (collection = 'checkout_success') > 0 AS purchased
        FROM ({EVENTS_IN_SESSIONS})
        GROUP BY ip, session
        HAVING count(*) >= 3 AND session_start >= '{TRAINING_CUTOFF}'
            AND NOT list_contains(list(collection ORDER BY time_stamp, _id)[:3], 'checkout_success')
    """
    scored = queries.session_purchase_propensity(spark, data_dir)
    in_range = scored.where("purchase_probability BETWEEN 0 AND 1").drop(
        "purchase_probability"
    )
    assert_matches_sql(in_range, data_dir, statement)


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, large_sample_dir):
    events = read_table(spark, large_sample_dir, "shop_events")
    prediction = propensity.predict_purchases(events, TRAINING_CUTOFF)
    scored = prediction.rows.toArrow().to_pandas()
    labels = scored["purchased"]
    probabilities = scored["purchase_probability"]
    u_statistic = (
        probabilities.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    roc_auc = u_statistic / (labels.sum() * (~labels).sum())
    assert roc_auc >= 0.72
    assert prediction.metrics["roc_auc"] == pytest.approx(roc_auc)
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)


def test_session_features_use_only_initial_events(spark):
    events = [
        make_event("search", second, ip)
        for ip in ("short", "long")
        for second in range(3)
    ]
    events.append(
        make_event("checkout_success", 3, "long", user_id_db="7", product_id="1")
    )
    features = collect_rows(
        propensity.build_session_features(make_dataframe(spark, "shop_events", events))
    )
    assert sorted(row["purchased"] for row in features) == [False, True]
    assert features[0]["tokens"] == features[1]["tokens"]


def test_every_product_is_assigned_a_split_and_scored(spark, data_dir):
    statement = f"""
        SELECT product_key,
            CASE WHEN product_gender NOT IN ('men', 'women') THEN 'unlabelled'
                WHEN product_key % 5 = 0 THEN 'test' ELSE 'train' END AS split,
            if(split = 'unlabelled', NULL, product_gender) AS known_gender
        FROM (SELECT DISTINCT ON (product_key) * FROM ({DIM_PRODUCTS}) ORDER BY 1, 2, 3, 4, 5, 6)
        WHERE product_key != -1
    """
    scored = queries.product_gender_imputation(spark, data_dir).where(
        "men_probability BETWEEN 0 AND 1 AND (predicted_gender = 'men') = (men_probability >= 0.5)"
    )
    assert_matches_sql(
        scored.select("product_key", "split", "known_gender"), data_dir, statement
    )


def test_gender_model_beats_majority_baseline_without_label_leakage(
    spark, large_sample_dir
):
    products = derive_products(spark, large_sample_dir)
    prediction = gender.impute_gender(products)
    held_out = collect_rows(prediction.rows.where("split = 'test'"))
    correct_count = sum(
        row["predicted_gender"] == row["known_gender"] for row in held_out
    )
    majority_count = max(Counter(row["known_gender"] for row in held_out).values())
    assert (correct_count - majority_count) / len(held_out) >= 0.08
    assert prediction.metrics["accuracy"] == pytest.approx(
        correct_count / len(held_out)
    )

    masked_gender = F.expr("if(product_key % 5 = 0, 'Unknown', product_gender)")
    masked_predictions = gender.impute_gender(
        products.withColumn("product_gender", masked_gender)
    ).rows
    assert dict(
        masked_predictions.select("product_key", "men_probability").collect()
    ) == pytest.approx(
        dict(prediction.rows.select("product_key", "men_probability").collect()),
        abs=1e-4,
    )


def test_forecast_includes_actual_and_baseline_orders(spark, data_dir):
    statement = (
        f"SELECT * FROM ({STOREFRONT_EVENTS}) WHERE collection = 'checkout_success'"
    )
    expected = []
    for (storefront,), orders in group_by(
        fetch_sql_rows(data_dir, statement), "storefront"
    ).items():
        day_offsets = [
            (order["event_date"] - FIRST_FORECAST_DAY).days for order in orders
        ]
        baseline = sum(-84 <= day < 0 for day in day_offsets) / 84
        expected += [
            (
                storefront,
                FIRST_FORECAST_DAY + timedelta(day),
                day_offsets.count(day),
                baseline,
            )
            for day in range(14 if min(day_offsets) < 0 else 0)
        ]
    forecast_df = queries.daily_order_forecast(spark, data_dir).where(
        "forecast_orders BETWEEN 0 AND 1e6"
    )
    assert_rows(forecast_df.drop("forecast_orders"), expected)


def test_forecast_beats_baseline_without_data_leakage(spark, large_sample_dir):
    events = read_table(spark, large_sample_dir, "shop_events")
    prediction = forecast.forecast_orders(events, FIRST_FORECAST_DAY)
    rows = collect_rows(prediction.rows)
    model_error, baseline_error = (
        sum((row[column] - row["actual_orders"]) ** 2 for row in rows)
        for column in ("forecast_orders", "baseline_orders")
    )
    assert model_error <= 0.9 * baseline_error
    assert list(prediction.metrics.values()) == pytest.approx(
        [model_error, baseline_error]
    )

    train_events = events.where(F.to_date("time_stamp") < FIRST_FORECAST_DAY)
    assert_rows(
        forecast.forecast_orders(train_events, FIRST_FORECAST_DAY).rows.drop(
            "actual_orders"
        ),
        rows,
    )


def test_forecast_uses_orders_older_than_twelve_weeks(spark):
    url = "https://www.acme.com/checkout"
    seconds_per_day = 86_400
    orders = [
        make_event(
            "checkout_success",
            -100 * seconds_per_day,
            current_url=url.replace(".com", ".de"),
        )
    ]
    orders += [
        make_event("checkout_success", n * seconds_per_day, current_url=url)
        for n in range(56)
    ]
    forecast_df = forecast.forecast_orders(
        make_dataframe(spark, "shop_events", orders), FIRST_FORECAST_DAY
    ).rows
    inactive_storefront = forecast_df.where(
        "storefront = 'acme.de' AND baseline_orders = 0"
    )
    assert inactive_storefront.where("forecast_orders > 0").count() == 14


def test_cooccurrence_includes_products_viewed_several_steps_apart(spark):
    views = [
        make_event(
            "view_product_detail",
            2_000 * step,
            user_id_db=str(user),
            product_id=str(step),
        )
        for user, length in [(1, 9), (2, 1)]
        for step in range(length)
    ]
    events = make_dataframe(spark, "shop_events", views)
    recs = recommendations.recommend_products(
        events, TRAINING_CUTOFF, popularity_weight=0
    ).rows
    assert_rows(
        recs, [(2, step, step, 0.5 ** (step - 1) / sqrt(3)) for step in range(1, 9)]
    )


def test_recommendations_match_brute_force_ranking(spark):
    rng = random.Random(1)
    # Most transitions involve one of two popular products, and some users have already viewed most related products.
    histories = [
        [
            rng.choice([step % 2, rng.randrange(60)])
            for step in range(rng.choice([4, 150]))
        ]
        for _ in range(40)
    ]
    views = [
        make_event(
            "view_product_detail", step, user_id_db=str(user), product_id=str(product)
        )
        for user, history in enumerate(histories)
        for step, product in enumerate(history)
    ]
    user_counts = Counter(product for history in histories for product in set(history))
    weights = defaultdict(Counter)
    for user, history in enumerate(histories):
        for (source_step, source_product), (step, product) in combinations(
            enumerate(history), 2
        ):
            user_weights = weights[frozenset({source_product, product})]
            user_weights[user] = max(
                user_weights[user], 0.5 ** (step - source_step - 1)
            )
    cooccurrence = Counter(
        {pair: fsum(user_weights.values()) for pair, user_weights in weights.items()}
    )
    expected = []
    for user, history in enumerate(histories):
        scores = {
            product: max(
                user_count * recommendations.POPULARITY_WEIGHT / sqrt(len(histories)),
                *(
                    cooccurrence[frozenset({viewed, product})]
                    / sqrt(user_counts[viewed] + 1)
                    for viewed in history
                ),
            )
            for product, user_count in user_counts.items()
            if product not in history
        }
        ranked = sorted(
            scores,
            key=lambda product: (-scores[product], -user_counts[product], product),
        )
        expected += [
            (user, rank, key, scores[key]) for rank, key in enumerate(ranked[:10], 1)
        ]
    events = make_dataframe(spark, "shop_events", views)
    assert_rows(
        recommendations.recommend_products(events, TRAINING_CUTOFF).rows, expected
    )
