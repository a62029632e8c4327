"""Tests for normalising, exporting, profiling and loading event documents."""

import json
from collections import Counter
from functools import partial

import pytest

from shopmill.plans.documents import (
    export,
    fields,
    load,
    normalise,
    queries,
    sql,
    steps,
)
from shopmill.plans.documents.archive import EventArchive
from shopmill.plans.documents.daily_sales import dump_to_daily_sales
from shopmill.plans.warehouse.sql import FACT_SALES_ORDER
from shopmill.sources.files import read_lines, read_lines_without_ids
from shopmill.sources.tables import read_table
from tests.support import plain_json as plain
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    collect_rows,
    fetch_sql_rows,
)
from tests.support.tables import (
    START_TIME,
    make_event,
    make_dataframe,
    read_part_file_lines,
    read_rows,
    write_tables,
)


@parametrize_queries(
    (queries.export_collections, sql.COLLECTION_STATS),
    (queries.archive_event_log, sql.DAILY_ARCHIVE_STATS),
    (queries.compact_jsonl, sql.MERGED_LINE_COUNTS),
    (steps.exported_times, sql.EXPORTED_TIMESTAMPS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def field_usage(data_dir):
    field_counts = Counter(
        name
        for document in plain.dumped_documents(data_dir).values()
        for name in document
    )
    return [{"field": name, "lines": count} for name, count in field_counts.items()]


def profile(data_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    occurrences = [
        {
            "path": path,
            "type": (
                "empty_string" if value == "" else type_names.get(type(value), "number")
            ),
            "line": line_id,
        }
        for line_id, document in plain.dumped_documents(data_dir).items()
        for path, value in plain.walk_json(document)
    ]
    for (path,), path_rows in plain.group_by(occurrences, "path").items():
        has_mixed_types = (
            len({row["type"] for row in path_rows} - {"null", "empty_string"}) > 1
        )
        for (json_type,), type_rows in plain.group_by(path_rows, "type").items():
            line_ids = {row["line"] for row in type_rows}
            yield path, json_type, len(type_rows), len(line_ids), min(
                line_ids
            ), has_mixed_types


def described(data_dir):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    return [
        {
            "line_id": line_id,
            "doc_id": string_or_none(document.get("_id")),
            "time_text": string_or_none(document.get("time_stamp")),
            "empty_arrays": plain.count_values(document, []),
            "empty_strings": plain.count_values(document, ""),
        }
        for line_id, document in plain.normalised_documents(data_dir).items()
    ]


def loaded(data_dir):
    for event in plain.typed_events(data_dir):
        cart, option = event["cart_products"], event["option"]
        amounts = [
            item["amount"] for item in cart or [] if item and item["amount"] is not None
        ]
        yield event | {
            "doc_id": event["_id"],
            "cart_items": None if cart is None else len(cart),
            "cart_quantity": sum(amounts) if amounts else None,
            "option_items": None if option is None else len(option),
        }


def quantities(data_dir):
    return [
        (event["line_id"], item and item["product_id"], item and item["amount"])
        for event in plain.typed_events(data_dir)
        for item in event["cart_products"] or []
    ]


def counts(data_dir):
    documents = plain.dumped_documents(data_dir)
    lines_by_file = plain.group_by(read_rows(data_dir, "event_documents"), "file_name")
    return [
        (file_name, len(lines), sum(line["line_id"] in documents for line in lines))
        for (file_name,), lines in lines_by_file.items()
    ]


@parametrize_queries(
    (queries.discover_event_fields, field_usage),
    (queries.event_field_profile, profile),
    (queries.load_raw_events, loaded),
    (steps.field_usage, field_usage),
    (steps.document_ids, described),
    (steps.document_counts, counts),
    (steps.dumped_quantities, quantities),
)
def test_query_matches_plain_python(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


def collect_documents(df):
    return {row["line_id"]: json.loads(row["document"]) for row in collect_rows(df)}


def test_export_normalises_every_document(spark, data_dir):
    result_df = queries.export_events(spark, data_dir)
    assert_rows(result_df.drop("document"), described(data_dir))
    assert collect_documents(result_df) == plain.normalised_documents(data_dir)


def test_export_round_trips_and_normalisation_is_idempotent(spark, odd_dir):
    normalised_rows = collect_rows(steps.normalised_documents(spark, odd_dir))
    exported_df = steps.exported_documents(spark, odd_dir)
    assert_rows(exported_df, normalised_rows)
    assert_rows(
        normalise.with_normalised_document(exported_df.toDF("line_text")).select(
            "document"
        ),
        normalised_rows,
    )


def test_every_empty_string_becomes_an_empty_array(spark, data_dir):
    source_documents = plain.dumped_documents(data_dir)
    expected = {
        line_id: plain.transform_values(
            document, lambda value, _: [] if value == "" else value
        )
        for line_id, document in source_documents.items()
    }
    result_df = queries.blanks_to_empty_arrays(spark, data_dir)
    assert collect_documents(result_df) == expected
    assert_rows(
        result_df.drop("document"),
        [
            (
                line_id,
                plain.count_values(document, ""),
                plain.count_values(expected[line_id], []),
            )
            for line_id, document in source_documents.items()
        ],
    )


def test_load_preserves_all_columns_and_quarantines_invalid_lines(
    spark, data_dir, tmp_path
):
    table = load.load_raw_events(queries.read_dump(spark, data_dir), str(tmp_path))
    assert (
        table.events.drop("line_id").schema
        == read_table(spark, data_dir, "shop_events").schema
    )
    assert_rows(table.events, plain.typed_events(data_dir))
    documents = plain.dumped_documents(data_dir)
    lines = read_rows(data_dir, "event_documents")
    assert_rows(
        table.quarantine, [line for line in lines if line["line_id"] not in documents]
    )


def expected_daily_sales(data_dir, scratch_dir):
    lookups = {
        name: read_rows(data_dir, name) for name in ("ip_locations", "exchange_rates")
    }
    typed_dir = write_tables(
        scratch_dir, shop_events=plain.typed_events(data_dir), **lookups
    )
    statement = f"""
        SELECT date_key, count(*) AS sales_lines, count(DISTINCT order_key) AS order_count,
            sum(product_quantity)::BIGINT AS quantity, sum(line_total_usd) AS revenue_usd
        FROM ({FACT_SALES_ORDER})
        GROUP BY date_key
    """
    return fetch_sql_rows(typed_dir, statement)


def test_daily_sales_pipeline_matches_sql_over_typed_events(spark, data_dir, tmp_path):
    result_df = queries.documents_to_daily_sales(spark, data_dir)
    assert_rows(result_df, expected_daily_sales(data_dir, tmp_path))


def test_daily_sales_pipeline_is_idempotent(spark, odd_dir, tmp_path):
    table_names = ("event_documents", "ip_locations", "exchange_rates")
    input_dfs = [read_table(spark, odd_dir, name) for name in table_names]
    for _ in range(2):
        result_df = dump_to_daily_sales(*input_dfs, f"{tmp_path}/chain")
    assert_rows(result_df, expected_daily_sales(odd_dir, tmp_path))


def make_event_documents_df(spark, *lines):
    return make_dataframe(
        spark,
        "event_documents",
        [(line_id, "dump", line) for line_id, line in enumerate(lines)],
    )


def test_export_limits_records_per_file_and_rejects_invalid_lines(spark, tmp_path):
    # Synthetic input: the document has an unpaired surrogate and numbers a double cannot represent.
    line = r'{"name": "Ros\u00e9 \ud800", "coupon": null, "n": [1.50,1e400,0.1000000000000000001]}'
    export.export_documents(
        normalise.with_normalised_document(make_event_documents_df(spark, '{"old":1}')),
        str(tmp_path),
    )
    lines_df = make_event_documents_df(spark, *[line] * 5, "cursor lost").coalesce(1)
    report = export.export_documents(
        normalise.with_normalised_document(lines_df), str(tmp_path), 2
    )

    assert report == export.ExportReport(source_lines=6, exported=5)
    expected_line = (
        r'{"name":"Rosé \ud800","coupon":null,"n":[1.50,1e400,0.1000000000000000001]}'
    )
    assert read_part_file_lines(tmp_path / "outcome=exported") == [
        [expected_line] * 2,
        [expected_line] * 2,
        [expected_line],
    ]
    rejected_record = '{"line_id":5,"file_name":"dump","line_text":"cursor lost"}'
    assert_rows(
        export.read_export(spark, str(tmp_path), export.REJECTED), [(rejected_record,)]
    )


def test_export_reports_failed_collection_and_continues(spark, odd_dir, tmp_path):
    read_collection = partial(read_table, spark, odd_dir)
    with pytest.raises(FileNotFoundError):
        export.export_collections(
            spark, ["ip_locations"], read_collection, f"{tmp_path}/absent"
        )
    for _ in range(2):
        report = export.export_collections(
            spark, ["unknown", "ip_locations"], read_collection, str(tmp_path)
        )
    assert list(report.failed) == ["unknown"]
    lines = [
        line
        for part_lines in read_part_file_lines(tmp_path / "ip_locations")
        for line in part_lines
    ]
    assert list(map(json.loads, lines)) == read_rows(odd_dir, "ip_locations")


def test_compaction_merges_matching_files_without_modifying_source(spark, tmp_path):
    source_dir = tmp_path / "dump"
    source_dir.mkdir()
    files = {"log_1.jsonl": b"a\r\n\n b \ra", "log_2.jsonl": b"{\n"}
    files |= {"log_3.tmp": b"x", "Log.jsonl": b"y"}
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    for _ in range(2):
        lines_df = read_lines_without_ids(spark, str(source_dir))
        export.compact_lines(lines_df, f"{tmp_path}/merged", "log", files=1)
    assert list(map(sorted, read_part_file_lines(tmp_path / "merged"))) == [
        ["", " b ", "a", "a", "{"]
    ]
    assert {file.name: file.read_bytes() for file in source_dir.iterdir()} == files


@pytest.mark.parametrize(
    "text, names, skipped",
    [('{"b":{"c":1}}\n{bad\n{"a\\"":null,"b":2}\n', ['a"', "b"], 1), ("[]\n\n", [], 2)],
)
def test_field_list_is_written_as_one_json_array(spark, tmp_path, text, names, skipped):
    (tmp_path / "dump.jsonl").write_text(text)
    report = fields.save_field_list(
        read_lines(spark, f"{tmp_path}/dump.jsonl"), f"{tmp_path}/out"
    )
    (part_lines,) = read_part_file_lines(tmp_path / "out")
    assert (json.loads("".join(part_lines)), report.lines_skipped) == (names, skipped)


def test_schemaless_export_preserves_all_documents(spark, data_dir):
    def unwrap_object_id(document):
        raw_id = document.get("_id")
        is_wrapped = isinstance(raw_id, dict) and [*map(type, raw_id.values())] == [str]
        return (
            document | {"_id": raw_id["$oid"]}
            if is_wrapped and "$oid" in raw_id
            else document
        )

    sources = {
        "events": plain.dumped_documents(data_dir).values(),
        "page_records": [
            row["record"] for row in plain.load_records(plain.read_page_files(data_dir))
        ],
        "ip_locations": read_rows(data_dir, "ip_locations"),
    }
    expected = Counter(
        (name, json.dumps(unwrap_object_id(document)))
        for name in sources
        for document in sources[name]
    )
    for row in collect_rows(queries.export_schemaless_collections(spark, data_dir)):
        name, doc_id, *stats, document_json = row.values()
        document = json.loads(document_json)
        values = [value for _, value in plain.walk_json(document)]
        char_count = sum(len(value) for value in values if isinstance(value, str))
        assert stats == [len(document), len(values), values.count(None), char_count]
        assert doc_id == (
            document["_id"] if isinstance(document.get("_id"), str) else None
        )
        expected[name, json.dumps(document)] -= 1
    assert not any(expected.values())


def test_archive_round_trips_rows_and_prunes_partitions(spark, tmp_path):
    event_types = ["search", "", None, " search", "checkout_success"]
    events = [
        make_event(event_type, day * 86_400, cart=[None])
        for event_type in event_types
        for day in range(3)
    ]
    events.append(make_event("search", time_stamp=None))
    archive = EventArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.replace(make_dataframe(spark, "shop_events", events + events[:4]))
    assert_rows(
        archive.read(), collect_rows(make_dataframe(spark, "shop_events", events))
    )

    partition_df = archive.read(START_TIME.date(), "search")
    (partition_file,) = partition_df.selectExpr("input_file_name()").first()
    # Corrupt all other files so that the read fails unless their partitions are pruned.
    for file in tmp_path.rglob("*.parquet"):
        if not partition_file.endswith(str(file)):
            file.write_bytes(b"not Parquet")
    assert_rows(archive.read(START_TIME.date(), "search").select("_id"), [events[0]])
