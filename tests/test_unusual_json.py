"""Test synthetic documents that are valid JSON but exceed typical parser limits."""

import csv
import re

import pytest

from shopmill.functions.json_text import (
    field_names,
    is_json_object,
    json_records,
    text_fields,
)
from shopmill.functions.rewriting import compact_document
from shopmill.plans.catalog import export, products
from shopmill.plans.catalog import queries as catalog
from shopmill.plans.crawl import queries as crawl
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.documents import queries as documents
from shopmill.plans.documents.normalise import read_documents
from tests.support.compare import assert_rows
from tests.support.tables import (
    START_TIME,
    make_dataframe,
    read_part_file_lines,
    write_tables,
)

JSON_VALUES = [
    "[" * 600 + "]" * 600,
    '{"a":[' * 2_500 + '1.50,"]\\"{"' + "]}" * 2_500,
    "[" * 30_000 + "null" + "]" * 30_000,
    "7" * 1_200,
    '{"' + "n" * 60_000 + '":1}',
    "12500000.5",
    "12345678901234567.89",
    "1e400",
    "-0",
    '[0.0005,-1.0E+2,"1.50",{"2.50":12.50}]',
    '["\\u00011.5",2.50]',
]
RECORDS = [
    f'{{"product_id":{n},"name":"é","price":{value}}}'
    for n, value in enumerate(JSON_VALUES)
]
EVENTS = [
    f'{{"_id":"{n}","field{n}":{value},"cart_products":[{{"note":{value},"amount":3}}],"ip":"x"}}'
    for n, value in enumerate(JSON_VALUES)
]
VALUE_INDICES = range(len(JSON_VALUES))


@pytest.fixture(scope="module")
def unusual_dir(tmp_path_factory):
    def make_page(record):
        return f'<script type="text/javascript">var react_data = {record};</script>'

    return write_tables(
        tmp_path_factory.mktemp("unusual"),
        event_documents=[(n, "dump", line) for n, line in enumerate(EVENTS)],
        crawl_hosts=[("a.test",)],
        crawl_product_ids=[(str(n),) for n in VALUE_INDICES],
        page_responses=[
            (n, "a.test", str(n), 0, 200, START_TIME, make_page(RECORDS[n]))
            for n in VALUE_INDICES
        ],
        page_files=[
            (f"{kind}{n}.json", text)
            for n, record in enumerate(RECORDS)
            for kind, text in [("one", record), ("array", f"[\n {record} ]")]
        ],
    )


def test_events_are_exported_loaded_and_profiled(spark, unusual_dir):
    exported = documents.export_events(spark, unusual_dir).select("doc_id", "document")
    assert_rows(exported, [(str(n), EVENTS[n]) for n in VALUE_INDICES])
    rewritten = documents.blanks_to_empty_arrays(spark, unusual_dir)
    assert_rows(rewritten.select("document"), zip(EVENTS))
    loaded = documents.load_raw_events(spark, unusual_dir).select(
        "doc_id", "ip", "cart_quantity"
    )
    assert_rows(loaded, [(str(n), "x", 3) for n in VALUE_INDICES])
    fields = ["_id", "cart_products", "ip", *(f"field{n}" for n in VALUE_INDICES)]
    assert_rows(documents.discover_event_fields(spark, unusual_dir), zip(fields))


def test_json_values_are_preserved_verbatim(spark, unusual_dir):
    expected = [(str(n), JSON_VALUES[n], "é") for n in VALUE_INDICES]
    columns = ("product_id", "price", "name")
    assert_rows(
        crawl.project_product_fields(spark, unusual_dir).select(*columns), expected
    )
    assert_rows(
        catalog.load_page_files(spark, unusual_dir).select(*columns), expected * 2
    )


@pytest.mark.parametrize(
    "from_pages", [True, False], ids=["crawled", "from array files"]
)
def test_catalog_exports_records_to_jsonl_and_csv(
    spark, unusual_dir, tmp_path, from_pages
):
    report = products.build_catalog(
        Frontier.from_tables(spark, unusual_dir),
        crawl.read_pages(spark, unusual_dir).filter(str(from_pages)),
        crawl.create_scratch_store(spark, unusual_dir),
        f"{tmp_path}/products",
        None if from_pages else catalog.read_files(spark, unusual_dir),
    )
    export.export_catalog(report.products.table, str(tmp_path))
    lines = [line for file in read_part_file_lines(tmp_path / "jsonl") for line in file]
    assert sorted(re.sub(',"_metadata":.*', "}", line) for line in lines) == sorted(
        RECORDS
    )
    prices = [
        row["price"]
        for file in read_part_file_lines(tmp_path / "csv")
        for row in csv.DictReader(file)
    ]
    assert sorted(prices) == sorted(JSON_VALUES)


def test_both_parsers_reject_malformed_deeply_nested_json(spark):
    def make_nested_json(inner, closing_brackets=30_000):
        return '{"a":' + "[" * 30_000 + inner + "]" * closing_brackets + "}"

    malformed = [
        "NaN",
        "[],NaN",
        "1,",
        "[}",
        '"open',
        "01",
        "[][]",
        "-[]",
        "{[]:1}",
        '"\\x"',
        "\\",
    ]
    texts = [
        *map(make_nested_json, malformed),
        make_nested_json("", 29_999),
        make_nested_json("", 30_001),
        make_nested_json("") + "}",
        make_nested_json("1,{}"),
    ]
    validity_df = make_dataframe(
        spark, "page_files", [(str(n), text) for n, text in enumerate(texts)]
    ).select(
        "file_name",
        is_json_object("file_text"),
        compact_document("file_text").isNotNull(),
    )
    assert_rows(
        validity_df, [(str(n), *[n == len(texts) - 1] * 2) for n in range(len(texts))]
    )


def test_top_level_parsing_is_consistent_beyond_parser_limits(spark):
    nested_json = JSON_VALUES[1]
    document = f'{{ "a" : 1, "deep": {nested_json}, "\\u0061": "x\\"\\n", "b": null, "c": [true , {{}}] }}'
    df = make_dataframe(
        spark, "page_files", [(f'[{{"a":{nested_json}}}, "{{}}"]', document)]
    )
    fields = text_fields("file_text", ["a", "b", "c", "d"])
    parsed_df = df.select(fields, field_names("file_text"), json_records("file_name"))
    expected_values = {"a": 'x"\n', "b": None, "c": "[true,{}]", "d": None}
    assert_rows(parsed_df, [(expected_values, ["a", "deep", "b", "c"], None)])


def test_reads_only_lines_with_a_single_json_object(spark, tmp_path):
    lines = ['{"a": 1}', "", '{"cut": ', "[1]", '{"a": 1} {}', "text", *EVENTS]
    (tmp_path / "dump.jsonl").write_text("\n".join(lines))
    assert_rows(
        read_documents(spark, str(tmp_path)).select("line_text"),
        zip([lines[0], *EVENTS]),
    )
