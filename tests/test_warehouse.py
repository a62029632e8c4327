"""Tests for the star schema, data marts and data quality checks."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopmill.plans.warehouse import (
    build,
    fact,
    marts,
    quality,
    queries,
    rates,
    sql,
    steps,
)
from shopmill.plans.warehouse.dimensions import dim_ip_location
from shopmill.plans.warehouse.incremental import IncrementalFact
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.plans.warehouse.rules import Rules
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import make_event, make_dataframe, write_tables


@parametrize_queries(
    (queries.dim_date, sql.DIM_DATE),
    (queries.dim_ip_location, sql.DIM_IP_LOCATION),
    (queries.dim_products, sql.DIM_PRODUCTS),
    (queries.dim_user, sql.DIM_USER),
    (queries.stg_fact_sales_order, sql.STAGED_SALES),
    (queries.fact_sales_order, sql.FACT_SALES_ORDER),
    (queries.total_revenue, sql.TOTAL_REVENUE),
    (queries.daily_avg_quantity, sql.DAILY_AVG_QUANTITY),
    (queries.daily_avg_orders, sql.DAILY_AVG_ORDERS),
    (queries.sales_by_gender, sql.SALES_BY_GENDER),
    (queries.sales_by_location, sql.SALES_BY_LOCATION),
    (queries.product_top_ten, sql.PRODUCT_TOP_TEN),
    (queries.check_join, sql.RESOLVED_VISITS),
    (queries.build_warehouse, sql.MODEL_ROW_COUNTS),
    (queries.quality_report, sql.QUALITY_REPORT),
    (queries.fact_incremental_merge, sql.DAILY_METRICS_BEFORE_AND_AFTER_MERGE),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


@parametrize_queries(
    (queries.stg_date, sql.DIM_DATE),
    (queries.stg_ip_location, sql.DIM_IP_LOCATION),
    (queries.stg_products, sql.DIM_PRODUCTS),
    (queries.stg_user, sql.DIM_USER),
    (steps.raw_catalog, sql.RAW_CATALOG),
    (steps.cleaned_product_names, sql.CLEANED_PRODUCT_NAMES),
    (steps.cleaned_product_traits, sql.CLEANED_PRODUCT_ATTRIBUTES),
    (steps.gendered_products, sql.GENDERED_PRODUCTS),
    (steps.unambiguous_products, sql.UNAMBIGUOUS_PRODUCTS),
    (steps.distinct_ip_rows, sql.DISTINCT_IP_ROWS),
    (steps.valid_ip_rows, sql.VALID_IP_ROWS),
    (steps.dated_events, sql.DATED_EVENTS),
    (steps.event_date_keys, sql.EVENT_DATE_KEYS),
    (steps.event_date_parts, sql.EVENT_DATE_PARTS),
    (steps.identified_events, sql.IDENTIFIED_EVENTS),
    (steps.users_with_several_addresses, sql.USERS_WITH_MULTIPLE_EMAILS),
    (steps.checkouts, sql.CHECKOUTS),
    (steps.order_headers, sql.ORDER_HEADERS),
    (steps.order_keys, sql.ORDER_KEYS),
    (steps.located_checkouts, sql.LOCATED_CHECKOUTS),
    (steps.sold_items, sql.SOLD_ITEMS),
    (steps.sold_item_prices, sql.SOLD_ITEM_PRICES),
    (steps.sales_key_parts, sql.SALES_KEY_PARTS),
    (steps.sales_hash_keys, sql.SALES_HASH_KEYS),
    (steps.cart_lines, sql.CART_LINES),
    (steps.lines_with_rates, sql.LINES_WITH_RATES),
    (steps.lines_in_dollars, sql.LINES_IN_USD),
    (steps.sales_with_products, sql.SALES_WITH_PRODUCTS),
    (steps.sales_with_dates, sql.SALES_WITH_DATES),
    (steps.sales_with_places, sql.SALES_WITH_LOCATIONS),
    (steps.sales_totals, sql.SALES_TOTALS),
    (steps.daily_quantities, sql.DAILY_QUANTITIES),
    (steps.mean_daily_quantity, sql.MEAN_DAILY_QUANTITY),
    (steps.daily_orders, sql.DAILY_ORDERS),
    (steps.daily_orders_beside_mean, sql.DAILY_ORDERS_WITH_MEAN),
    (steps.best_lines, sql.TOP_LINE_PER_PRODUCT),
    (steps.ten_best_lines, sql.TOP_TEN_LINES),
    (steps.product_visits, sql.PRODUCT_VISITS),
    (steps.fact_null_checks, sql.FACT_NULL_CHECKS),
    (steps.fact_key_check, sql.FACT_KEY_CHECK),
    (steps.published_sales_models, sql.SALES_MODEL_ROW_COUNTS),
)
def test_step_matches_sql(spark, odd_dir, query, expected):
    assert_matches_sql(query(spark, odd_dir), odd_dir, expected)


def make_order_event(last_octet, order_id, user_id, email, event_time, cart):
    return make_event(
        "checkout_success",
        ip=f"192.0.2.{last_octet}",
        cart=cart,
        order_id=order_id,
        user_id_db=user_id,
        email_address=email,
        time_stamp=datetime.fromisoformat(event_time),
        local_time=event_time,
    )


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    """Return a small synthetic dataset whose expected results were calculated by hand."""
    eur_cart = [(1, 1, "100.00", "€"), (1, 3, "200.00", "€"), (2, 1, "50.00", "€")]
    gbp_cart = [(2, 2, "80.00", "£"), (3, 1, "1,234.00", "£"), (None, 1, "9.00", "£")]
    input_dir = write_tables(
        tmp_path_factory.mktemp("small_shop"),
        shop_events=[
            make_order_event(
                1, "100", "7", "a@example.com", "2020-04-05 10:00", eur_cart
            ),
            make_order_event(
                2, "101", "8", "b@example.com", "2020-05-05 11:00", gbp_cart
            ),
            make_order_event(
                3, "102", "", "", "2020-04-06 12:00", [(4, 1, "1000.00", "L")]
            ),
            make_order_event(
                5,
                "x",
                "7",
                "a@example.com",
                "2020-04-06 13:00",
                [(5, 2, "10.00", "zz")],
            ),
            make_order_event(
                4,
                "104",
                "8",
                "b2@example.com",
                "2020-04-06 14:00",
                [(1, 1, "5.00", "$")],
            ),
            make_order_event(
                9, "105", None, None, "2020-04-06 15:00", [(1, 1, "5.00", "$")]
            ),
            make_order_event(1, "106", "7", "a@example.com", "2020-04-06 16:00", []),
            make_event(
                "view_product_detail",
                time_stamp=datetime(2020, 4, 7, 9),
                product_id="1",
            ),
        ],
        ip_locations=[
            ("192.0.2.1", "DE", "Germany", "Berlin", "Berlin"),
            ("192.0.2.2", "GB", "United Kingdom", "England", " London "),
            ("192.0.2.3", "HN", "Honduras", "Cortes", "Choloma"),
            ("192.0.2.4", "-", "-", "-", "-"),
            ("192.0.2.5", "DE", "Germany", "Berlin", "Berlin"),
        ],
        raw_products=[
            (1, "Ring A", None, None, None, "Rings", "classic", "ring", "women"),
            (2, "Ring B", None, None, None, "Rings", "", "ring", "men"),
            (3, ""),
            (4, None, None, None, None, "Rings", "classic", "ring", "women"),
            (5, "Box", None, None, None, "Extras", "gift", "box", "false"),
            (None, "Orphan", None, None, None, "Rings", "classic", "ring", "men"),
        ],
        exchange_rates=[
            (None, "US", "$", None, 1.0),
            (None, "DE", "€", None, 1.1),
            (None, "FR", "€", None, 1.1),
            (None, "GB", "£", None, 1.25),
            (None, "HN", "L", None, 0.04),
            (None, "AL", "L", None, 0.01),
        ],
    )
    return build.RawTables.read(spark, input_dir)


@pytest.fixture
def warehouse(spark):
    with Warehouse.in_scratch(spark) as temp_warehouse:
        yield temp_warehouse


def build_sales_fact(raw_tables, **corrections):
    inputs = raw_tables.shop_events, raw_tables.ip_locations, raw_tables.exchange_rates
    return fact.fact_sales_order(*inputs, Rules(**corrections))


def test_rebuilt_warehouse_matches_expected_results(spark, small_shop, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), "hand_worked", {"mart": "hand_worked_marts"}
    )
    build.build_warehouse(small_shop, warehouse)
    models = build.build_warehouse(small_shop, warehouse)

    sales_df = models["fact_sales_order"]
    assert_rows(
        sales_df.drop("sales_hash_key", "location_key", "local_time", "ip_address"),
        [
            (1, 7, 20200405, 100, 4, 165, "€", 660),
            (2, 7, 20200405, 100, 1, 55, "€", 55),
            (2, 8, 20200505, 101, 2, 100, "£", 200),
            (3, 8, 20200505, 101, 1, 0, "£", 0),
            (4, -1, 20200406, 102, 1, 40, "L", 40),
            (4, -1, 20200406, 102, 1, 10, "L", 10),
            (5, 7, 20200406, -1, 2, 10, "Unknown", 20),
        ],
    )
    assert spark.table("hand_worked.stg_fact_sales_order").count() == 9
    assert_rows(
        spark.table("hand_worked.dim_date").drop("day_of_month", "month", "year"),
        [
            (20200405, 5, 1, 96),
            (20200406, 6, 2, 97),
            (20200407, 7, 3, 98),
            (20200505, 5, 3, 126),
        ],
    )
    assert_rows(models["dim_user"], [(7, "a@example.com"), (-1, "Unknown")])
    assert_rows(spark.table("hand_worked_marts.total_revenue"), [(985,)])
    assert models["daily_avg_quantity"].collect() == [(5, 8, 6.0), (6, 4, 6.0)]
    assert_rows(models["daily_avg_orders"], [(2,)])
    assert_rows(
        models["sales_by_gender"], [(1, "women"), *[(2, "men"), (4, "women")] * 2]
    )
    assert_rows(
        models["product_top_ten"],
        [
            (1, "Ring A", 165, "women", 660),
            (2, "Ring B", 100, "men", 200),
            (3, "", 0, "Unknown", 0),
        ],
    )
    visits_df = models["check_join"].drop("location_key")
    assert_rows(visits_df, [(1, "192.0.2.1", "GermanyBerlinBerlin")])

    report = quality.check_warehouse(warehouse)
    assert not report.passed
    assert report.results.count() == 68
    assert_rows(
        report.results.filter("failures > 0"),
        [
            ("stg_fact_sales_order", "sales_hash_key", "unique", 3),
            ("fact_sales_order", "sales_hash_key", "unique", 1),
        ],
    )


def test_one_rate_per_symbol_passes_every_check(warehouse, small_shop):
    build.build_warehouse(small_shop, warehouse, Rules(one_rate_per_symbol=True))
    assert quality.check_warehouse(warehouse).passed


@pytest.mark.parametrize(
    "correction, revenue",
    [
        ("one_rate_per_symbol", 975),
        ("weighted_total", 1095),
        ("localized_prices", 2527.5),
        ("keep_unlocated", 995),
    ],
)
def test_correction_changes_revenue(small_shop, correction, revenue):
    assert_rows(
        marts.total_revenue(build_sales_fact(small_shop, **{correction: True})),
        [(revenue,)],
    )


def test_calendar_days_rule_groups_by_full_date(small_shop):
    sales_df = build_sales_fact(small_shop)
    rules = Rules(calendar_days=True)
    assert_rows(marts.daily_avg_orders(sales_df, rules), [(4 / 3,)])
    assert_rows(
        marts.daily_avg_quantity(sales_df, rules),
        [(20200405, 5, 4), (20200406, 4, 4), (20200505, 3, 4)],
    )


def test_key_separator_prevents_location_key_collisions(spark):
    locations_df = make_dataframe(
        spark, "ip_locations", [("a", "X", "X", "c", "ab"), ("b", "X", "X", "bc", "a")]
    )
    assert dim_ip_location(locations_df).select("location_key").distinct().count() == 1
    with_separator_df = dim_ip_location(locations_df, Rules(key_separator="|"))
    assert with_separator_df.select("location_key").distinct().count() == 2


def test_sales_by_location_keeps_unmatched_ips_with_null_location(small_shop):
    locations_df = dim_ip_location(small_shop.ip_locations)
    result_df = marts.sales_by_location(
        build_sales_fact(small_shop, keep_unlocated=True), locations_df
    )
    unmatched_rows = [(None, None, None, "192.0.2.4"), (None, None, None, "192.0.2.9")]
    assert_rows(result_df.filter("city IS NULL"), unmatched_rows)


def test_reads_table_without_catalog_entry(spark, warehouse, small_shop):
    warehouse.publish("exchange_rates", small_shop.exchange_rates)
    spark.sql(f"DROP TABLE {warehouse.default_schema}.exchange_rates")
    assert warehouse.read("exchange_rates").count() == 6


@pytest.mark.parametrize("rate", ["abc", "NaN", "12d", '"1,5"'])
def test_invalid_rate_file_is_rejected_without_overwriting_table(
    warehouse, tmp_path, rate
):
    header = "country_name,country_code,currency_symbol,currency_name,exchange_rate_to_usd\r\n"
    valid_path = tmp_path / "good.csv"
    invalid_path = tmp_path / "faulty.csv"
    valid_path.write_bytes(
        f'{header}"Isles, Free",NA, $,"",6.4E-07\r\nZ,Z,z,z,\r\n'.encode()
    )
    invalid_path.write_bytes(f"{header}Nowhere,NO,n,name,{rate}\r\n".encode())
    rates.load_exchange_rates(warehouse, str(valid_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="not a number"):
        rates.load_exchange_rates(warehouse, str(invalid_path))
    expected_rows = [
        ("Isles, Free", "NA", " $", None, 6.4e-07),
        ("Z", "Z", "z", "z", None),
    ]
    assert_rows(warehouse.read("exchange_rates"), expected_rows)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, small_shop, tmp_path, monkeypatch
):
    def list_partition_files(date_key):
        return set(Path(tmp_path, "fact", f"date_key={date_key}").iterdir())

    fact_table = IncrementalFact(spark, str(tmp_path))
    lookups = small_shop.ip_locations, small_shop.exchange_rates
    fact_table.merge("first", small_shop.shop_events, *lookups)
    unaffected_files = list_partition_files(20200505)
    affected_files = list_partition_files(20200405)

    resent_order = make_order_event(
        1, "100", "7", None, "2020-04-05 10:00", [(1, 2, "600.00", "€")]
    )
    late_events_df = make_dataframe(spark, "shop_events", [resent_order])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(fact, "fact_rows", lambda lines_df: 1 / 0)
        fact_table.merge("second", late_events_df, *lookups)
    for _ in range(2):
        assert fact_table.merge("second", late_events_df, *lookups) == [20200405]

    assert list_partition_files(20200505) == unaffected_files
    assert list_partition_files(20200405) != affected_files
    rebuilt_df = fact.fact_sales_order(
        small_shop.shop_events.unionByName(late_events_df), *lookups
    )
    assert_rows(fact_table.read(), collect_rows(rebuilt_df))


def test_merge_reads_only_affected_partitions(spark, small_shop, tmp_path):
    fact_table = IncrementalFact(spark, str(tmp_path))
    lookups = small_shop.ip_locations, small_shop.exchange_rates
    fact_table.merge("first", small_shop.shop_events, *lookups)
    # Corrupt the files in all other date partitions so that any attempt to read them fails.
    unaffected_files = [
        file
        for file in tmp_path.glob("loads/**/*.parquet")
        if "20200405" not in str(file)
    ]
    for file in unaffected_files:
        file.write_bytes(b"not Parquet")
    resent_order = make_order_event(
        1, "100", "7", None, "2020-04-05 10:00", [(1, 2, "600.00", "€")]
    )
    fact_table.merge(
        "second", make_dataframe(spark, "shop_events", [resent_order]), *lookups
    )
    assert unaffected_files
    assert_rows(
        fact_table.read().filter("product_key = 1").select("product_quantity"), [(6,)]
    )


def test_views_use_configured_schema_and_persist_across_sessions(
    spark, small_shop, sample_dir, tmp_path
):
    warehouse_a = Warehouse(spark, f"{tmp_path}/a", "shop_a", {"staging": "stg_a"})
    warehouse_b = Warehouse(spark, f"{tmp_path}/b", "shop_b")
    build.publish_staging(build.RawTables.read(spark, sample_dir), warehouse_a)
    build.publish_staging(build.RawTables.read(spark, sample_dir), warehouse_b)
    build.publish_staging(replace(small_shop, locations={}), warehouse_a)

    new_session = spark.newSession()
    assert new_session.catalog.getTable("stg_a.stg_products").tableType == "VIEW"
    assert new_session.table("stg_a.stg_fact_sales_order").count() == 9
    assert (
        warehouse_a.read("stg_products").count()
        == new_session.table("stg_a.stg_products").count()
        == 6
    )
    assert_matches_sql(
        new_session.table("shop_b.stg_products"), sample_dir, sql.DIM_PRODUCTS
    )


@pytest.mark.parametrize(
    "rules",
    [
        Rules(one_rate_per_symbol=True, keep_unlocated=True),
        Rules(weighted_total=True, localized_prices=True, key_separator="'\\|"),
    ],
)
def test_sales_view_applies_correction_rules(spark, odd_dir, warehouse, rules):
    raw_tables = build.RawTables.read(spark, odd_dir)
    expected_df = fact.build_staged_sales(
        raw_tables.shop_events,
        raw_tables.ip_locations,
        raw_tables.exchange_rates,
        rules,
    )
    view_df = build.publish_staging(raw_tables, warehouse, rules)[
        "stg_fact_sales_order"
    ]
    assert view_df.dtypes == expected_df.dtypes
    assert_rows(view_df, collect_rows(expected_df))


def test_temporary_warehouse_cleans_up_schemas(spark, odd_dir):
    schemas_before = spark.catalog.listDatabases()
    assert steps.published_sales_models(spark, odd_dir).count() == 2
    assert spark.catalog.listDatabases() == schemas_before


def test_failing_row_counts_match_quality_report(spark, data_dir):
    failing_df = queries.quality_failing_rows(spark, data_dir)
    failure_counts_df = failing_df.groupBy("model", "column_name", "check_name").agg(
        F.expr(
            "if(check_name = 'unique', count(DISTINCT failing_value), count(*)) AS failures"
        )
    )
    report = fetch_sql_rows(data_dir, sql.QUALITY_REPORT)
    assert_rows(failure_counts_df, [check for check in report if check["failures"]])
    duplicate_groups = failing_df.dropna(subset="occurrences").groupBy(
        "model", "failing_value", "occurrences"
    )
    assert duplicate_groups.count().filter("count != occurrences").isEmpty()


def test_row_is_reported_once_per_failed_check(spark):
    rows = [(1, "a"), (1, None), (2, "b"), (None, None), (None, "c")]
    df = spark.createDataFrame(rows, "id long, name string")
    assert_rows(
        quality.failing_rows("model", df, quality.ModelChecks("id")).drop("model"),
        [
            ("id", "unique", 1, 2, 1, "a"),
            ("id", "unique", 1, 2, 1, None),
            ("name", "not_null", None, None, 1, None),
            ("id", "not_null", None, None, None, None),
            ("name", "not_null", None, None, None, None),
            ("id", "not_null", None, None, None, "c"),
        ],
    )
