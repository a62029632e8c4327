"""Test the sales reports and the audits of their input data."""

import math

from shopmill.plans.audits import queries as audits
from shopmill.plans.audits import sql as audits_sql
from shopmill.plans.sales import queries, sql
from tests.support.compare import (
    assert_matches_sql,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.plain_json import group_by


@parametrize_queries(
    (queries.daily_sales_calendar, sql.SALES_CALENDAR),
    (queries.revenue_by_place_rollup, sql.LOCATION_ROLLUP),
    (queries.revenue_by_product_cube, sql.PRODUCT_CUBE),
    (queries.top_products_by_country, sql.TOP_PRODUCTS_BY_COUNTRY),
    (queries.corrected_sales_lines, sql.CORRECTED_SALES_LINES),
    (queries.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    (queries.frequent_product_sets, sql.FREQUENT_PRODUCT_SETS),
    (audits.localized_prices, audits_sql.PRICE_PARSING_COMPARISON),
    (audits.cart_item_audit, audits_sql.CART_ITEM_FINDINGS),
    (audits.repeated_checkouts, audits_sql.DUPLICATE_CHECKOUTS),
    (audits.revenue_by_correction, audits_sql.REVENUE_BY_CORRECTION),
    (audits.fact_orphan_keys, audits_sql.ORPHAN_KEYS),
    (audits.conflicting_users, audits_sql.CONFLICTING_USERS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_order_value_quantiles_are_within_one_percent_rank_error(spark, estimate_dir):
    orders_by_group = group_by(
        fetch_sql_rows(estimate_dir, sql.ORDER_VALUES),
        "sales_month",
        "product_currency",
    )
    estimates = collect_rows(queries.approx_order_value_quantiles(spark, estimate_dir))
    assert len(estimates) == len(orders_by_group)
    for row in estimates:
        values = sorted(
            o["value"]
            for o in orders_by_group[row["sales_month"], row["product_currency"]]
        )
        assert row["order_count"] == len(values)
        for quantile, column in [(0.5, "p50_usd"), (0.9, "p90_usd"), (0.99, "p99_usd")]:
            lower_bound = values[
                max(math.floor((quantile - 0.01) * len(values)), 1) - 1
            ]
            upper_bound = values[
                min(math.ceil((quantile + 0.01) * len(values)), len(values)) - 1
            ]
            assert lower_bound - 1e-6 <= row[column] <= upper_bound + 1e-6
