"""Tests that compare reports with hand-calculated results for a small synthetic shop."""

from datetime import timedelta

import pytest

from shopmill.plans.audits import queries as audits
from shopmill.plans.behaviour import queries as behaviour
from shopmill.plans.customers import queries as customers
from shopmill.plans.sales import queries as sales
from tests.support.compare import assert_rows, parametrize_queries
from tests.support.tables import START_TIME, make_event, write_tables

SECONDS_PER_DAY = 86_400
VISITOR_IPS = FULDA, TOURS, NOWHERE = "192.0.2.1", "192.0.2.2", "192.0.2.3"
RECOMMENDATION = "product_detail_recommendation"


def at(offset_seconds):
    return START_TIME + timedelta(seconds=offset_seconds)


def date_at(offset_days):
    return at(offset_days * SECONDS_PER_DAY).date()


def make_order_event(
    event_id, offset_seconds, ip, order_id, user_id, email, *cart_items
):
    fields = {
        "_id": event_id,
        "order_id": order_id,
        "user_id_db": user_id,
        "email_address": email,
    }
    return make_event(
        "checkout_success", offset_seconds, ip, list(cart_items), **fields
    )


def choice(ip, product_id, *label_value_pairs):
    options = [
        {"option_label": label, "value_label": value}
        for label, value in label_value_pairs
    ]
    return make_event(
        "select_product_option", ip=ip, product_id=product_id, option=options
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    mixed_currency_cart = (1, 1, "8", "L"), (2, 1, "4", "€"), (3, 1, "3", "zz")
    return write_tables(
        tmp_path_factory.mktemp("hand_worked"),
        shop_events=[
            make_order_event(
                "o1", 100, FULDA, "1", "7", "a@x", (1, 1, "10", "€"), (2, 1, "5", "€")
            ),
            make_order_event(
                "o2",
                2 * SECONDS_PER_DAY,
                FULDA,
                "2",
                "7",
                "b@x",
                (1, 2, "10", "€"),
                (2, 1, "1,50", "€"),
            ),
            make_order_event(
                "o3", 8 * SECONDS_PER_DAY, TOURS, "3", "8", "B@x", *mixed_currency_cart
            ),
            make_order_event(
                "o4",
                8 * SECONDS_PER_DAY,
                NOWHERE,
                "4",
                "",
                "g@x",
                (3, 1, "10", "€"),
                (3, 3, "20", "€"),
            ),
            make_order_event("o5", 9 * SECONDS_PER_DAY, NOWHERE, " 4", "", "g@x"),
            make_event(
                "search", 7 * SECONDS_PER_DAY, user_id_db="7", email_address="b@x"
            ),
            make_event("search", user_id_db="9"),
            *(
                make_event("view_product_detail", 10, ip, product_id="1")
                for ip in VISITOR_IPS
            ),
            make_event("add_to_cart_action", 50, FULDA, product_id="1"),
            make_event("add_to_cart_action", 5, TOURS, product_id="1"),
            make_event("add_to_cart_action", 60, NOWHERE, product_id="1"),
            choice(FULDA, "1", (" Metal", "Gold"), ("size", "")),
            choice(TOURS, "2", ("metal", "gold"), ("Metal", "Silver")),
            make_event(
                f"{RECOMMENDATION}_visible", current_url="https://www.acme.de/a"
            ),
            make_event(f"{RECOMMENDATION}_visible", current_url="https://ACME.de/b"),
            make_event(f"{RECOMMENDATION}_noticed", current_url="https://acme.de/b"),
            make_event(
                f"{RECOMMENDATION}_noticed", current_url="https://mirror.test/b"
            ),
            make_event(
                "product_view_all_recommend_clicked", current_url="https://acme.fr/"
            ),
        ],
        ip_locations=[
            (FULDA, "DE", "Germany", "Hesse", "Fulda"),
            (TOURS, "FR", "France", "Loire", "Tours"),
        ],
        raw_products=[
            (1, "Ring", None, None, None, "Rings", None, None, "women"),
            (2, "Band", None, None, None, "Rings", None, None, "men"),
        ],
        exchange_rates=[
            (None, "DE", "€", None, 2.0),
            (None, "FR", "€", None, 2.0),
            (None, "HN", "L", None, 0.5),
            (None, "AL", "L", None, 0.25),
        ],
    )


EXPECTED_REVENUE_CALENDAR = [
    (date_at(0), 1, 2, 30, 30, 30),
    (date_at(1), 0, 0, 0, 15, 30),
    (date_at(2), 1, 3, 40, 70 / 3, 70),
    *((date_at(day), 0, 0, 0, 70 / (day + 1), 70) for day in range(3, 7)),
    (date_at(7), 0, 0, 0, 40 / 7, 70),
    (date_at(8), 1, 4, 17, 57 / 7, 87),
]
EXPECTED_LOCATION_ROLLUP = [
    ("city", "Germany", "Hesse", "Fulda", 4, 2, 1, 70),
    ("region", "Germany", "Hesse", None, 4, 2, 1, 70),
    ("country", "Germany", None, None, 4, 2, 1, 70),
    ("city", "France", "Loire", "Tours", 4, 1, 1, 17),
    ("region", "France", "Loire", None, 4, 1, 1, 17),
    ("country", "France", None, None, 4, 1, 1, 17),
    ("total", None, None, None, 8, 3, 2, 87),
]
EXPECTED_PRODUCT_GROUPS = [
    *((category, "women", 4, 1, 5, 66) for category in ("Rings", None)),
    *((category, "men", 3, 1, 3, 18) for category in ("Rings", None)),
    *((category, "Unknown", 1, 1, 1, 3) for category in ("Unknown", None)),
    ("Rings", None, 7, 2, 8, 84),
    ("Unknown", None, 1, 1, 1, 3),
    (None, None, 8, 3, 9, 87),
]
EXPECTED_TOP_PRODUCTS = [
    ("Germany", 1, 1, "Ring", 3, 60),
    ("Germany", 2, 2, "Band", 2, 10),
    ("France", 1, 2, "Band", 1, 8),
    ("France", 2, 1, "Ring", 2, 6),
    ("France", 3, 3, "Unknown", 1, 3),
]
EXPECTED_CORRECTED_LINES = [
    ("o1", 1, "€", "DE", 2, 1, 20),
    ("o1", 2, "€", "DE", 2, 1, 10),
    ("o2", 1, "€", "DE", 2, 2, 40),
    ("o2", 2, "€", "DE", 2, 1, 3),
    ("o3", 1, "L", "FR", 0.25, 1, 2),
    ("o3", 2, "€", "FR", 2, 1, 8),
    ("o3", 3, "zz", "FR", 1, 1, 3),
    ("o4", 3, "€", None, 2, 4, 140),
]
EXPECTED_PARSED_PRICES = [
    ("10", 3, 10, 10),
    ("1,50", 1, None, 1.5),
    *((str(n), 1, n, n) for n in (3, 4, 5, 8, 20)),
]
EXPECTED_FINDINGS = [
    ("€", "clean", 4, 3, 5),
    ("€", "unreadable_price", 1, 1, 1),
    ("€", "unlocated", 2, 1, 4),
    ("L", "several_rates", 1, 1, 1),
    ("zz", "no_rate", 1, 1, 1),
]
EXPECTED_CORRECTION_IMPACT = [
    ("none", 8, 9, 87),
    ("one_rate_per_symbol", 7, 8, 83),
    ("keep_unlocated", 9, 13, 207),
    ("weighted_total", 8, 9, 87),
    ("localized_prices", 8, 9, 90),
    ("all", 8, 12, 226),
]
EXPECTED_ORPHAN_COUNTS = [
    ("dim_date", 8, 0, 0, 8, 0, 0),
    ("dim_ip_location", 8, 0, 0, 8, 0, 0),
    ("dim_products", 8, 0, 1, 7, 0, 1),
    ("dim_user", 8, 0, 4, 4, 0, 1),
]
EXPECTED_EMAIL_HISTORY = [
    (7, 1, "a@x", at(100), at(2 * SECONDS_PER_DAY), False, 1),
    (7, 2, "b@x", at(2 * SECONDS_PER_DAY), None, True, 2),
    (8, 1, "B@x", at(8 * SECONDS_PER_DAY), None, True, 1),
]
EXPECTED_COHORTS = [
    (date_at(0), 0, 2, 2, 1, 1),
    (date_at(0), 1, 2, 1, 0, 0.5),
    (date_at(7), 0, 1, 1, 1, 1),
]
EXPECTED_OPTION_SHARES = [
    ("Rings", "metal", "gold", 2, 2, 2 / 3),
    ("Rings", "metal", "silver", 1, 1, 1 / 3),
]
EXPECTED_CLICK_THROUGH_RATES = [
    ("acme.de", date_at(0), 2, 1, 0, 0.5, 0),
    ("acme.fr", date_at(0), 0, 0, 1, None, None),
]


@parametrize_queries(
    (sales.daily_sales_calendar, EXPECTED_REVENUE_CALENDAR),
    (sales.revenue_by_place_rollup, EXPECTED_LOCATION_ROLLUP),
    (
        sales.revenue_by_product_cube,
        [(month, *row) for month in (202401, None) for row in EXPECTED_PRODUCT_GROUPS],
    ),
    (sales.top_products_by_country, EXPECTED_TOP_PRODUCTS),
    (sales.corrected_sales_lines, EXPECTED_CORRECTED_LINES),
    (sales.products_bought_together, [(1, 1, 2, 3, 1, 4 / 3), (2, 1, 1, 3, 1, 4 / 3)]),
    (sales.frequent_product_sets, [("1,2", 2, 3, 0.75)]),
    (audits.localized_prices, EXPECTED_PARSED_PRICES),
    (audits.cart_item_audit, EXPECTED_FINDINGS),
    (
        audits.repeated_checkouts,
        [
            (
                NOWHERE,
                "4",
                2,
                2,
                0,
                "o4",
                at(8 * SECONDS_PER_DAY),
                at(9 * SECONDS_PER_DAY),
            )
        ],
    ),
    (audits.revenue_by_correction, EXPECTED_CORRECTION_IMPACT),
    (audits.fact_orphan_keys, EXPECTED_ORPHAN_COUNTS),
    (audits.conflicting_users, [(7, "a@x", 2, 1), (7, "b@x", 2, 2)]),
    (customers.user_email_history, EXPECTED_EMAIL_HISTORY),
    (customers.cohort_retention, EXPECTED_COHORTS),
    (customers.customer_identity_groups, [(7, 7, 2, 2), (8, 7, 2, 2), (9, 9, 1, 0)]),
    (customers.customer_value, [(7, 6, 2, 70, 1, 3, 3), (8, 0, 1, 17, 3, 1, 1)]),
    (behaviour.product_funnel, [(1, 3, 2, 1, 1 / 3)]),
    (behaviour.option_popularity, EXPECTED_OPTION_SHARES),
    (behaviour.recommendation_click_through, EXPECTED_CLICK_THROUGH_RATES),
)
def test_report_matches_hand_calculated_rows(spark, shop_dir, query, expected):
    assert_rows(query(spark, shop_dir), expected)
