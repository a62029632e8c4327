"""Tests for loading, deduplicating, exporting and comparing product records."""

import csv
import json
from statistics import median

from shopmill.plans.catalog import export, products, queries, records, sql, steps
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.queries import read_pages, create_scratch_store
from shopmill.sources.files import read_whole_files
from tests.support import plain_pages
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    collect_rows,
)
from tests.support.plain_json import (
    parse_integer,
    parse_number,
    to_json_text,
    deduplicate_records,
    group_by,
    load_records,
    read_page_files,
)
from tests.support.tables import (
    SCHEMAS,
    make_dataframe,
    read_part_file_lines,
    read_rows,
)


@parametrize_queries(
    (queries.catalog_coverage, sql.CATALOG_COVERAGE),
    (queries.near_duplicate_products, sql.NEAR_DUPLICATE_PRODUCTS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def loaded(data_dir):
    return load_records(read_page_files(data_dir))


def deduplicated(data_dir):
    return deduplicate_records(loaded(data_dir))


def exported(data_dir):
    fields = (
        "product_id",
        "name",
        "min_price_format",
        "visible_contents",
        "page_title",
    )
    return [
        {name: to_json_text(product["record"].get(name)) or None for name in fields}
        | {"file_format": file_format, "has_id": file_format == "csv"}
        for product in deduplicated(data_dir)
        for file_format in ("jsonl", "csv")
    ]


def raw_products(data_dir):
    return [
        {
            name: to_json_text(product["record"].get(name))
            for name in SCHEMAS["raw_products"].names
        }
        | {"product_id": parse_integer(product["product_id"])}
        for product in deduplicated(data_dir)
    ]


def build_record_files(pairs):
    saved_pairs = (pair for pair in pairs if pair["record_name"])
    return {pair["record_name"]: json.dumps(pair["record"]) for pair in saved_pairs}


def built(data_dir):
    new_files = build_record_files(plain_pages.run_outcomes(data_dir))
    deduplicated_rows = deduplicate_records(
        load_records(read_page_files(data_dir) | new_files)
    )
    return [
        row | {"from_run": row["file_name"] in new_files} for row in deduplicated_rows
    ]


def both_loads(data_dir):
    return loaded(data_dir) + load_records(
        build_record_files(plain_pages.pair_outcomes(data_dir))
    )


def all_documents(data_dir):
    rows = loaded(data_dir) + read_rows(data_dir, "raw_products")
    null_defaults = dict.fromkeys(name for row in rows for name in row)
    return [
        null_defaults | row | {"product_id": to_json_text(row["product_id"])}
        for row in rows
    ]


def changes(data_dir):
    first_records = (
        row
        for row in loaded(data_dir)
        if row["record_index"] == 0 and row["status"] is None
    )
    old_records = {row["file_name"]: row for row in first_records}
    for new in plain_pages.pair_outcomes(data_dir):
        old = old_records.get(new["record_name"], {})
        field_changes = [
            label
            for field, label in [("price", "repriced"), ("name", "renamed")]
            if len({old.get(field), new[field]} - {None}) == 2
        ]
        existing_record_changes = {"not_found": ["withdrawn"], "payload": field_changes}
        changes_by_outcome = existing_record_changes if old else {"payload": ["new"]}
        for change in changes_by_outcome.get(new["outcome"], [])[:1]:
            pair = new["domain"], new["product_id"]
            yield *pair, change, old.get("name"), new["name"], old.get("price"), new[
                "price"
            ]


def price_spread(data_dir):
    rates = read_rows(data_dir, "exchange_rates")
    offers = [
        row | {"store": row["record"]["store_code"]}
        for row in loaded(data_dir)
        if row["product_id"] is not None
        and (parse_number(row["price"]) or 0) > 0
        and isinstance(row["record"].get("store_code"), str)
    ]
    for (product_id,), product_offers in group_by(offers, "product_id").items():
        usd_prices = {}
        for (store,), (offer, *_) in group_by(product_offers, "store").items():
            store_rates = [
                r for r in rates if (r["country_code"] or "?").lower() == store.lower()
            ]
            valid_rates = [
                r["exchange_rate_to_usd"]
                for r in store_rates
                if r["exchange_rate_to_usd"]
            ]
            if valid_rates:
                usd_prices[store] = parse_number(offer["price"]) * min(valid_rates)
        if len(usd_prices) > 1:
            values = usd_prices.values()
            cheapest_store = min(sorted(usd_prices), key=usd_prices.get)
            yield product_id, len(values), min(values), median(values), max(
                values
            ), cheapest_store


@parametrize_queries(
    (queries.load_page_files, loaded),
    (queries.dedupe_products, deduplicated),
    (queries.export_catalog, exported),
    (queries.load_raw_products, raw_products),
    (queries.build_catalog, built),
    (queries.catalog_changes, changes),
    (queries.storefront_price_spread, price_spread),
    (steps.appended_loads, both_loads),
    (steps.all_product_documents, all_documents),
)
def test_query_matches_python_reference(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


def test_deduplication_preserves_full_records(spark, data_dir):
    first_records = collect_rows(steps.get_first_records(spark, data_dir))
    assert {row["product_id"]: json.loads(row["record"]) for row in first_records} == {
        row["product_id"]: row["record"] for row in deduplicated(data_dir)
    }


def test_appends_records_and_reports_unreadable_files(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "one + é.json").write_text('{\n  "product_id": 1\n}')
    (pages_dir / "two.json").write_text('[\n{"product_id": 1},\n{"product_id": 2}\n]')
    (pages_dir / "cut.json").write_text('{"product_id": ')
    (pages_dir / "notes.txt").write_text('{"product_id": 3}')
    for _ in range(2):
        report = records.append_records(
            read_whole_files(spark, str(pages_dir)), f"{tmp_path}/table"
        )

    assert (report.records_loaded, report.files_skipped) == (3, 1)
    assert_rows(report.unreadable_files, [("cut.json",)])
    rows_per_load = [("one + é.json", "1"), ("two.json", "1"), ("two.json", "2")]
    assert_rows(report.table.select("file_name", "product_id"), rows_per_load * 2)


def parse_record_files(spark, *contents):
    files = [
        (f"{index}.json", json.dumps(content)) for index, content in enumerate(contents)
    ]
    return records.read_records(make_dataframe(spark, "page_files", files))


def test_prefer_payload_overrides_earlier_status_record(spark):
    records_df = parse_record_files(
        spark, {"product_id": "1", "status": "not_found"}, {"product_id": 1}
    )
    assert_rows(
        products.deduplicate_products(records_df).select("status"), [("not_found",)]
    )
    deduplicated_df = products.deduplicate_products(records_df, prefer_payload=True)
    assert_rows(deduplicated_df.select("status", "group_records"), [(None, 2)])


def test_empty_input_logs_error_and_preserves_existing_products(
    spark, tmp_path, caplog
):
    assert (
        products.write_products(
            parse_record_files(spark, {"product_id": 1}), str(tmp_path)
        ).written
        == 1
    )
    assert (
        products.write_products(
            parse_record_files(spark, "moved"), str(tmp_path)
        ).written
        == 0
    )
    assert [entry.levelname for entry in caplog.records] == ["ERROR"]
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_export_overwrites_with_valid_jsonl_and_csv(spark, tmp_path):
    product = {
        "product_id": 1,
        "name": ' Rosé 💍, "A"\n',
        "Name": "x",
        "tags": ["💍"],
        "sku": None,
    }
    product |= {"timestamp": 1704351269.792, "gender": False}
    export.export_catalog(parse_record_files(spark, {"old": 1}), str(tmp_path))
    export.export_catalog(
        parse_record_files(spark, product | {"_id": 9}, {"status": "gone"}),
        str(tmp_path),
    )

    lines = sorted(
        line for file in read_part_file_lines(tmp_path / "jsonl") for line in file
    )
    assert list(map(json.loads, lines)) == [product, {"status": "gone"}]
    assert "Rosé 💍" in lines[0]
    rows = []
    for file in (tmp_path / "csv").glob("part-*"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert len({row.pop("_id") for row in rows}) == 2
    empty_row = dict.fromkeys([*product, "status"], "")
    assert sorted(rows, key=lambda row: row["status"]) == [
        empty_row
        | {"product_id": "1", "name": product["name"], "Name": "x", "tags": '["💍"]'}
        | {"timestamp": "1704351269.792", "gender": "false"},
        empty_row | {"status": "gone"},
    ]


def test_build_catalog_is_idempotent(spark, odd_dir, tmp_path):
    frontier = Frontier.from_tables(spark, odd_dir)
    store = create_scratch_store(spark, odd_dir)
    responses_df = read_pages(spark, odd_dir)
    existing_files_df = queries.read_files(spark, odd_dir)
    for _ in range(2):
        report = products.build_catalog(
            frontier, responses_df, store, str(tmp_path), existing_files_df
        )
    assert_rows(report.products.table.drop("record", "from_run"), built(odd_dir))


def test_every_file_in_directory_is_loaded_or_reported(spark, tmp_path):
    pages_dir = tmp_path / "saved pages"
    (pages_dir / "subfolder.json").mkdir(parents=True)
    valid_files = ["_a_2.json", ".b.json", "h:8080_4.json", "[x]%20*.json"]
    for name in valid_files:
        (pages_dir / name).write_text('{"product_id": 1}')
    (pages_dir / "empty.json").touch()
    (pages_dir / "latin.json").write_bytes(b'{"name": "\xe9"}')
    report = records.append_records(
        read_whole_files(spark, str(pages_dir)), f"{tmp_path}/table"
    )
    assert_rows(report.table.select("file_name"), zip(valid_files))
    assert_rows(report.unreadable_files, [("empty.json",), ("latin.json",)])
