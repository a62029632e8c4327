"""Tests for sessionization, conversion, navigation and traffic analytics."""

import math
from collections import Counter
from datetime import date
from itertools import pairwise

import numpy as np

from shopmill.event_types import RECOMMENDATION_CLICKED
from shopmill.operators.pieces import CHUNK_ROWS_CONFIG_KEY
from shopmill.plans.behaviour import (
    conversion,
    navigation,
    queries,
    sessions,
    sql,
    traffic,
)
from shopmill.plans.customers.queries import user_email_history
from shopmill.plans.customers.sql import EMAIL_HISTORY
from shopmill.session import session_settings
from shopmill.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import make_event, make_dataframe

HOUR, DAY, TICK = 3_600, 86_400, 1e-6


@parametrize_queries(
    (queries.visitor_sessions, sql.VISITOR_SESSIONS),
    (queries.product_funnel, sql.PRODUCT_FUNNEL),
    (queries.abandoned_carts, sql.ABANDONED_CARTS),
    (queries.recommendation_attribution, sql.RECOMMENDATION_ATTRIBUTION),
    (queries.recommendation_click_through, sql.RECOMMENDATION_CLICK_THROUGH),
    (queries.option_popularity, sql.OPTION_POPULARITY),
    (queries.burst_ips, sql.BURST_IPS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def get_session_sequences(data_dir, value_expr):
    statement = f"""
        SELECT list({value_expr} ORDER BY time_stamp, _id) AS steps
        FROM ({sql.EVENTS_IN_SESSIONS})
        WHERE {value_expr} IS NOT NULL
        GROUP BY ip, session
    """
    return [row["steps"] for row in fetch_sql_rows(data_dir, statement)]


def build_transition_matrix(transitions):
    nodes = list({node for transition in transitions for node in transition})
    node_index = {node: index for index, node in enumerate(nodes)}
    counts = np.zeros((len(nodes), len(nodes)), dtype=int)
    for source, target in transitions:
        counts[node_index[source], node_index[target]] += 1
    return nodes, counts


def page_ranks(data_dir):
    views = get_session_sequences(
        data_dir, "if(collection = 'view_product_detail', product_key, NULL)"
    )
    nodes, counts = build_transition_matrix(
        [(a, b) for steps in views for a, b in pairwise(steps) if a != b]
    )
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    weights = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = 0.15 / len(nodes) + 0.85 * scores @ weights
    return zip(
        nodes, counts.sum(axis=0).tolist(), counts.sum(axis=1).tolist(), scores.tolist()
    )


def reach_probabilities(data_dir):
    transitions = []
    for steps in get_session_sequences(data_dir, "collection"):
        converted = "checkout_success" in steps
        transitions += pairwise(
            steps[: steps.index("checkout_success") + 1]
            if converted
            else [*steps, None]
        )
    nodes, counts = build_transition_matrix(transitions)
    checkout_index = nodes.index("checkout_success")
    exit_index = nodes.index(None)
    counts[checkout_index, checkout_index] = counts[exit_index, exit_index] = 1
    absorption_matrix = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), 2**14
    )
    return [
        (
            node,
            int(row.sum()),
            int(row[exit_index]),
            float(probabilities[checkout_index]),
        )
        for node, row, probabilities in zip(nodes, counts, absorption_matrix)
        if node not in ("checkout_success", None)
    ]


@parametrize_queries(
    (queries.product_navigation_rank, page_ranks),
    (queries.checkout_reach_probability, reach_probabilities),
)
def test_query_matches_numpy_reference(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


def test_chunking_skewed_buckets_preserves_results(spark, odd_dir):
    with session_settings(spark, {CHUNK_ROWS_CONFIG_KEY: "2"}):
        probabilities_df = queries.checkout_reach_probability(spark, odd_dir)
        assert_rows(probabilities_df, reach_probabilities(odd_dir))
        for query, expected in [
            (queries.abandoned_carts, sql.ABANDONED_CARTS),
            (queries.recommendation_attribution, sql.RECOMMENDATION_ATTRIBUTION),
            (user_email_history, EMAIL_HISTORY),
        ]:
            assert_matches_sql(query(spark, odd_dir), odd_dir, expected)


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    events = [make_event("search", seconds) for seconds in (-1, 1_799, 3_599 + TICK)]
    sessions_df = sessions.build_visitor_sessions(
        make_dataframe(spark, "shop_events", events * 2)
    )
    assert_rows(sessions_df.select("event_count"), [(2,), (1,)])


def test_any_event_type_extends_session_between_product_views(spark):
    views = [
        (0, "1"),
        (HOUR, "2"),
        (1.5 * HOUR, "ring"),
        (2 * HOUR, "3"),
        (3 * HOUR + TICK, "4"),
    ]
    events = [
        make_event("view_product_detail", seconds, product_id=key)
        for seconds, key in views
    ]
    events += [make_event(None, 0.5 * HOUR), make_event("search", 2.5 * HOUR)]
    events += [make_event("search", 2.75 * HOUR, ip="192.0.2.2")]
    transitions_df = navigation.count_product_transitions(
        make_dataframe(spark, "shop_events", events * 2)
    )
    assert_rows(transitions_df, [(1, 2, 1), (2, 3, 1)])


def test_abandonment_and_attribution_windows_are_inclusive(spark):
    events = [make_event("checkout_success", 0, cart=[(1, 1, "1", "$")])]
    for name, seconds in [("early", -TICK), ("just", 0)]:
        events += [
            make_event(
                "add_to_cart_action", seconds - DAY, product_id="1", _id=f"{name} add"
            ),
            make_event(
                RECOMMENDATION_CLICKED, seconds - 7 * DAY, product_id="1", _id=name
            ),
        ]
    events_df = make_dataframe(spark, "shop_events", events)
    assert_rows(
        conversion.find_abandoned_carts(events_df).select("event_id"), [("early add",)]
    )
    for input_df, expected in [
        (events_df, ("just", 7 * DAY)),
        (events_df.filter("_id != 'just'"), (None, None)),
    ]:
        attributed_df = conversion.attribute_purchases_to_recommendations(input_df)
        assert_rows(attributed_df.select("click_id", "seconds_to_purchase"), [expected])


def test_burst_is_counted_across_hour_boundary(spark):
    times = [HOUR - 30, HOUR - 30 + TICK, HOUR - 1, HOUR, HOUR + 30, HOUR + 30]
    events_df = make_dataframe(
        spark, "shop_events", [make_event("search", seconds) for seconds in times]
    )
    assert_rows(
        traffic.find_burst_ips(events_df, min_events=2).select("peak_events"), [(5,)]
    )


def test_active_visitor_estimates_are_within_five_percent(spark, estimate_dir):
    statement = """
        SELECT time_stamp::DATE AS day, count(*) AS row_count, list(DISTINCT ip) AS ips
        FROM shop_events WHERE time_stamp IS NOT NULL AND ip != '' GROUP BY day
    """
    daily_stats = {row["day"]: row for row in fetch_sql_rows(estimate_dir, statement)}
    estimates = collect_rows(queries.approx_active_visitors(spark, estimate_dir))
    assert len(estimates) == len(daily_stats)
    for row in estimates:
        assert row["row_count"] == daily_stats[row["event_date"]]["row_count"]
        for window_days in (1, 7, 28):
            window_dates = [
                day
                for day in daily_stats
                if 0 <= (row["event_date"] - day).days < window_days
            ]
            exact_count = len(
                {ip for day in window_dates for ip in daily_stats[day]["ips"]}
            )
            assert abs(row[f"visitors_{window_days}d"] - exact_count) <= max(
                0.05 * exact_count, 2
            )


def test_daily_sketches_estimate_visitors_for_date_range(spark, sample_dir):
    sketches_df = traffic.build_daily_visitor_sketches(
        read_table(spark, sample_dir, "shop_events")
    )
    (estimate,) = traffic.estimate_visitors_between(
        sketches_df, date(2024, 1, 1), date(2024, 1, 31)
    ).first()
    statement = (
        "SELECT DISTINCT ip FROM shop_events WHERE month(time_stamp) = 1 AND ip != ''"
    )
    assert math.isclose(
        estimate, len(fetch_sql_rows(sample_dir, statement)), rel_tol=0.05
    )


def assert_heavy_hitters(heavy_hitters, values):
    exact_counts, total = Counter(values), len(values)
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["field_value"] for row in heavy_hitters}
    for row in heavy_hitters:
        assert row["total_rows"] == total
        assert exact_counts[row["field_value"]] >= 0.004 * total
        assert abs(
            row["estimated_rows"] - exact_counts[row["field_value"]]
        ) <= math.ceil(0.001 * total)


def test_heavy_hitters_are_found_in_each_field(spark, estimate_dir):
    heavy_hitters = collect_rows(queries.approx_heavy_hitters(spark, estimate_dir))
    for field in traffic.HEAVY_HITTER_FIELDS:
        rows = fetch_sql_rows(
            estimate_dir, f"SELECT {field} FROM shop_events WHERE {field} != ''"
        )
        assert_heavy_hitters(
            [r for r in heavy_hitters if r["field"] == field], [r[field] for r in rows]
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 252 = 1 THEN 'out' ELSE string(id) END"
    events_df = spark.range(400_000, numPartitions=6).selectExpr(f"{value_expr} AS ip")
    heavy_hitters = collect_rows(traffic.find_heavy_hitters(events_df, ["ip"]))
    assert_heavy_hitters(heavy_hitters, events_df.toArrow()["ip"].to_pylist())
