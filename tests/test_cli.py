"""End-to-end CLI tests that chain commands through their output files, as a scheduler would."""

import json

import pytest

from shopmill import cli
from shopmill.plans.audits.sql import DUPLICATE_CHECKOUTS
from shopmill.plans.warehouse.sql import FACT_SALES_ORDER
from shopmill.streaming.sql import CRAWL_QUEUE
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.tables import (
    START_TIME,
    make_event,
    read_part_file_lines,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


def test_pipeline_from_events_to_catalog_export(spark, run, tmp_path, capsys):
    html = '<script type=text/javascript>var react_data = {"product_id":7,"name":"Ring"};</script>'
    write_tables(
        tmp_path / "raw",
        shop_events=[
            make_event(
                "view_product_detail",
                current_url="https://www.gems.de/a",
                product_id="7",
            ),
            make_event(
                "add_to_cart_action",
                current_url="https://mirror.test/b",
                product_id="8",
            ),
        ],
        page_responses=[(1, "www.gems.de", "7", 0, 200, START_TIME, html)],
    )
    for line in (
        "discover-hosts @raw @hosts",
        "discover-hosts @raw @hosts --merge",
        "keep-storefronts @hosts @shops --brand gems",
        "shard-product-ids @raw @ids --shard-size 1",
        "process-responses @shops @ids/shard=1 @raw/page_responses.parquet @store",
        "list-pending @shops @ids @store @pending",
        "show-ledger @store",
        "reset-ledger @store",
        "build-catalog @shops @ids @raw/page_responses.parquet @store @products",
        "export-catalog @products @export",
        "load-products @products @raw_products",
    ):
        assert run(line) == 0

    assert "success" in capsys.readouterr().out
    pending_df = spark.read.parquet(f"{tmp_path}/pending").select("url")
    assert_rows(pending_df, [("https://www.gems.de/catalog/product/view/id/8",)])
    (line,) = (
        line
        for file in read_part_file_lines(tmp_path / "export" / "jsonl")
        for line in file
    )
    assert json.loads(line)["name"] == "Ring"
    products_df = spark.read.parquet(f"{tmp_path}/raw_products")
    assert_rows(products_df.select("product_id", "name"), [(7, "Ring")])


def test_deduplication_fails_until_a_record_is_loaded(run, tmp_path):
    (tmp_path / "pages").mkdir()
    for name, text, exit_code in [
        ("cut.json", "{", 1),
        ("whole.json", '{"product_id": 1}', 0),
    ]:
        (tmp_path / "pages" / name).write_text(text)
        assert run("load-records @pages @records") == 0
        assert run("dedupe-products @records @products") == exit_code
    assert ["file_name", "cut.json"] in read_part_file_lines(
        tmp_path / "records" / "_unreadable"
    )


def test_pipeline_from_dump_and_rates_to_validated_warehouse(spark, run, tmp_path):
    order = {
        "_id": {"$oid": "a1"},
        "collection": "checkout_success",
        "time_stamp": {"$date": "2024-01-05T10:00:00Z"},
        "local_time": "11:00",
        "ip": "192.0.2.1",
        "cart_products": [
            {"product_id": "7", "amount": 2, "price": "10,50", "currency": "€"}
        ],
    }
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "log_1.jsonl").write_text(
        f"{json.dumps(order)}\ncursor lost\n"
    )
    (tmp_path / "rates.csv").write_text(
        "country_name,country_code,currency_symbol,currency_name,exchange_rate_to_usd\n"
        "Germany,DE,€,euro,2\n",
        encoding="utf-8",
    )
    write_tables(
        tmp_path / "raw",
        ip_locations=[("192.0.2.1", "DE", "Germany", "Hesse", "Fulda")],
    )
    warehouse_args = "@raw @warehouse --schema cli --schema-for mart=reports --correct localized_prices"
    for line in (
        "compact-jsonl @dump log @merged --parts 1",
        "discover-fields @merged @fields",
        "discover-fields @merged @profile --profile",
        "export-events @merged @export",
        "load-events @merged @raw/shop_events.parquet",
        "load-rates @rates.csv @warehouse --schema cli",
        f"build-warehouse {warehouse_args}",
        f"check-warehouse {warehouse_args} --store-failures",
        "archive-events @raw @archive",
        "refresh @raw @run @refreshed --schema again --correct localized_prices",
        "stream users @raw @users",
        "dump-to-sales @merged @raw @chain --correct localized_prices",
    ):
        assert run(line) == 0

    assert_rows(spark.table("reports.total_revenue"), [(42,)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/chain/daily_sales"), [(20240105, 1, 1, 2, 21)]
    )
    assert_rows(spark.table("again.total_revenue"), [(21,)])
    assert spark.table("cli.failing_rows").isEmpty()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/archive").select("_id").dropna(), [("a1",)]
    )
    assert run("export-collections @raw @chain --names ip_locations missing") == 1


def test_export_collections_preserves_undeclared_fields_in_all_formats(
    spark, run, tmp_path
):
    spark.sql("SELECT 1 AS extra, string(NULL) AS ip").write.parquet(
        f"{tmp_path}/own.parquet"
    )
    (tmp_path / "log.jsonl").write_text(
        '{"_id": {"$oid": "a"}, "at": {"$date": ""}, "n":1.50}\n[]'
    )
    (tmp_path / "list.csv").write_text('code,name\n007,"a,b"\n')
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "a.json").write_text('[{"option": ""}]')
    (tmp_path / "out").mkdir()
    names = "own log=jsonl:@log.jsonl list=csv:@list.csv pages=json_files:@pages"
    assert run(f"export-collections @ @out --names {names}") == 0
    assert {
        folder.name: sum(read_part_file_lines(folder), [])
        for folder in (tmp_path / "out").iterdir()
    } == {
        "own": ['{"extra":1,"ip":null}'],
        "log": ['{"_id":"a","at":{"$date":""},"n":1.50}'],
        "list": ['{"code":"007","name":"a,b"}'],
        "pages": ['{"option":""}'],
    }


@pytest.mark.parametrize(
    "line, result, expected",
    [
        ("report repeated_checkouts {0} @out", "out", DUPLICATE_CHECKOUTS),
        ("stream crawl_queue {0} @out", "out/table", CRAWL_QUEUE),
        (
            "merge-fact {0}/shop_events.parquet first {0} @out",
            "out/fact",
            f"SELECT * EXCLUDE (date_key), date_key FROM ({FACT_SALES_ORDER})",
        ),
    ],
    ids=["report", "stream", "merge-fact"],
)
def test_command_writes_expected_table(
    spark, run, odd_dir, tmp_path, line, result, expected
):
    assert run(line.format(odd_dir)) == 0
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/{result}"), odd_dir, expected)


@pytest.mark.parametrize(
    "command", ["recommend-products", "score-sessions", "forecast-orders"]
)
def test_model_command_accepts_date_argument(spark, run, odd_dir, tmp_path, command):
    assert run(f"{command} {odd_dir} 2024-02-01 @out") == 0
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_unknown_report_is_rejected(run):
    with pytest.raises(SystemExit):
        run("report no_such_report @raw @out")
