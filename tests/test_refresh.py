"""Test the end-to-end refresh against a reference pipeline in plain Python and SQL."""

import json

import pytest

from shopmill.plans.catalog.products import build_catalog
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.run import CrawlStore
from shopmill.plans.crawl.sql import PENDING_PAIRS
from shopmill.plans.discovery import sql as discovery_sql
from shopmill.plans.refresh.run import refresh_shop
from shopmill.plans.warehouse import build, quality, sql
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.session import session_settings
from shopmill.sources.tables import read_table
from tests.support import plain_json as plain
from tests.support import plain_pages
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import SCHEMAS, read_part_file_lines, read_rows, write_tables


def run_stages_manually(data_dir, output_dir):
    """Return a directory of expected warehouse input tables and row counts for the other datasets."""
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    tables["shop_events"] += plain.typed_events(data_dir)
    loaded_dir = write_tables(output_dir / "loaded", **tables)
    tables["crawl_hosts"] = fetch_sql_rows(
        loaded_dir, discovery_sql.DISTINCT_STOREFRONTS
    )
    tables["crawl_product_ids"] = fetch_sql_rows(
        loaded_dir, discovery_sql.DISTINCT_PRODUCT_IDS
    )
    discovery_dir = write_tables(output_dir / "listed", **tables)

    saved_pairs = [
        pair for pair in plain_pages.run_outcomes(discovery_dir) if pair["record_name"]
    ]
    new_files = {
        pair["record_name"]: json.dumps(pair["record"]) for pair in saved_pairs
    }
    records = plain.load_records(plain.read_page_files(data_dir) | new_files)
    tables["raw_products"] = [
        {
            name: plain.to_json_text(row["record"].get(name))
            for name in SCHEMAS["raw_products"].names
        }
        | {"product_id": plain.parse_integer(row["product_id"])}
        for row in plain.deduplicate_records(records)
    ]
    return write_tables(output_dir / "built", **tables), {
        "events": len(tables["shop_events"]),
        "hosts": len(tables["crawl_hosts"]),
        "product_ids": len(tables["crawl_product_ids"]),
        "pending_pairs": len(fetch_sql_rows(discovery_dir, PENDING_PAIRS))
        - len(saved_pairs),
        "page_records": len(records),
        "raw_products": len(tables["raw_products"]),
    }


def test_refresh_rerun_after_failure_matches_reference(
    spark, data_dir, tmp_path, monkeypatch
):
    with Warehouse.in_scratch(spark) as warehouse:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(build, "build_warehouse", lambda *_: 1 / 0)
            refresh_shop(data_dir, f"{tmp_path}/run", warehouse)
        refresh = refresh_shop(data_dir, f"{tmp_path}/run", warehouse)
    summary = {row["dataset"]: row for row in collect_rows(refresh.summary())}

    reference_dir, row_counts = run_stages_manually(data_dir, tmp_path)
    row_counts |= {
        row["model"]: row["row_count"]
        for row in fetch_sql_rows(reference_dir, sql.MODEL_ROW_COUNTS)
    }
    assert {name: row["row_count"] for name, row in summary.items()} == row_counts
    checks_by_model = plain.group_by(
        fetch_sql_rows(reference_dir, sql.QUALITY_REPORT), "model"
    )
    failures = {
        model: sum(check["failures"] for check in checks)
        for (model,), checks in checks_by_model.items()
    }
    assert all(row["failures"] == failures.get(name) for name, row in summary.items())
    sales = fetch_sql_rows(reference_dir, sql.FACT_SALES_ORDER)
    fact_summary = summary["fact_sales_order"]
    assert fact_summary["products"] == len({sale["product_key"] for sale in sales})
    assert fact_summary["revenue_usd"] == pytest.approx(
        sum(sale["line_total_usd"] or 0 for sale in sales)
    )
    assert_matches_sql(refresh.checks.results, reference_dir, sql.QUALITY_REPORT)
    assert summary["hosts"]["products"] is summary["hosts"]["revenue_usd"] is None
    assert any(
        len(file) > 1
        for file in read_part_file_lines(tmp_path / "run" / "unreadable_files")
    )


def expected_dataset_summary(name, df):
    rows = collect_rows(df)
    product_count = revenue = None
    for key in {"product_key", "product_id"}.intersection(df.columns):
        product_count = len({row[key] for row in rows} - {None})
    if "line_total_usd" in df.columns:
        revenue = sum(row["line_total_usd"] or 0 for row in rows)
    return name, len(rows), product_count, revenue


@pytest.mark.parametrize("empty", [False, True], ids=["odd rows", "no rows"])
def test_views_are_not_recomputed(spark, odd_dir, tmp_path, monkeypatch, capsys, empty):
    raw_dir = write_tables(tmp_path / "raw") if empty else odd_dir
    run_checks = quality.run_checks
    models_scanning_events = []

    def run_checks_spy(model, df, checks, **totals):
        if any("shop_events.parquet" in file for file in df.inputFiles()):
            models_scanning_events.append(model)
        return run_checks(model, df, checks, **totals)

    monkeypatch.setattr(quality, "run_checks", run_checks_spy)
    with Warehouse.in_scratch(spark) as warehouse:
        refresh = refresh_shop(raw_dir, f"{tmp_path}/run", warehouse)

    expected = [expected_dataset_summary(*entry) for entry in refresh.datasets.items()]
    assert_rows(refresh.summary().drop("failures"), expected)
    assert models_scanning_events == ["stg_fact_sales_order"]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        refresh.summary().explain()
    # The only remaining scan counts the products in the event log itself.
    assert capsys.readouterr().out.count("shop_events.parquet") == 1


def test_unreadable_files_are_listed_without_reparsing(spark, tmp_path):
    # Synthetic files, some of them deliberately corrupted.
    files = [
        ("two.json", '[{"product_id": 1}, {"product_id": 1}]'),
        ("bare.json", "{}"),
        ("none.json", "[]"),
        *[("cut.json", '{"product_id": ')] * 2,
        ("blank.json", ""),
        ("null.json", None),
        ("notes.txt", "{"),
        (None, "{"),
    ]
    raw_dir = write_tables(tmp_path / "raw", page_files=files)
    load_result = build_catalog(
        Frontier.from_tables(spark, raw_dir),
        read_table(spark, raw_dir, "page_responses"),
        CrawlStore.at(spark, f"{tmp_path}/crawl"),
        f"{tmp_path}/products",
        read_table(spark, raw_dir, "page_files"),
    ).load

    assert (load_result.records_loaded, load_result.files_skipped) == (3, 4)
    loaded = load_result.table.select("file_name", "record_index", "product_id")
    assert_rows(
        loaded, [("two.json", 0, "1"), ("two.json", 1, "1"), ("bare.json", 0, None)]
    )
    assert_rows(
        load_result.unreadable_files,
        [*[("cut.json",)] * 2, ("blank.json",), ("null.json",)],
    )
    assert not any(
        "page_files" in file for file in load_result.unreadable_files.inputFiles()
    )
