"""Tests for the crawl frontier, crawl ledger and page extraction."""

import json
import random
import re
import time
from datetime import UTC, datetime
from statistics import mean

import pytest
from pyspark.sql import functions as F

from shopmill.plans.crawl import extraction, ledger, queries, records, run, sql, steps
from shopmill.plans.crawl.frontier import Frontier
from shopmill.session import session_settings
from shopmill.sources.keyed_table import KeyedTable
from tests.support import plain_pages
from tests.support.compare import assert_matches_sql, assert_rows, parametrize_queries
from tests.support.plain_json import to_json_text, group_by
from tests.support.tables import START_TIME, make_dataframe, read_rows


@parametrize_queries(
    (queries.crawl_pending_work, sql.PENDING_WORK),
    (queries.crawl_run_summary, sql.RUN_SUMMARY),
    (queries.resolve_attempts, sql.RESOLVED_ATTEMPTS),
    (queries.ledger_stats, sql.STATUS_COUNTS),
    (queries.upsert_ledger, sql.MERGED_LEDGER),
    (queries.reset_ledger, sql.RESET_BY_HOST),
    (steps.frontier_pairs, sql.FRONTIER_PAIRS),
    (steps.pending_pairs, sql.PENDING_PAIRS),
    (steps.requested_urls, sql.REQUESTED_URLS),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def pages(data_dir):
    return plain_pages.fetched_pages(data_dir).items()


def scripts(data_dir):
    return [
        (key, *entry)
        for key, page in pages(data_dir)
        for entry in enumerate(page.scripts)
    ]


def pattern_payloads(data_dir):
    return [(key, *page.match) for key, page in pages(data_dir) if page.match]


def fallback_payloads(data_dir):
    return [
        (key, page.payload)
        for key, page in pages(data_dir)
        if page.payload and not page.match
    ]


def titles(data_dir):
    return [(key, page.title, page.size) for key, page in pages(data_dir)]


def product_fields(data_dir):
    return [
        {
            name: to_json_text(page.content.get(name))
            for name in extraction.CATALOG_FIELDS
        }
        | {
            "fields_extracted": len(page.kept) - 1,
            "total_fields_available": len(page.content),
        }
        | {"response_id": key}
        for key, page in pages(data_dir)
        if page.payload
    ]


def stored_records(data_dir):
    status_field_counts = {"not_found": 5, "no_react_data": 7}
    return [
        pair
        | {"file_name": pair["record_name"]}
        | {
            "field_count": status_field_counts.get(
                pair["outcome"], len(pair["record"]) + 1
            )
        }
        for pair in plain_pages.decided_pairs(data_dir)
    ]


def host_health(data_dir):
    pairs_by_host = group_by(plain_pages.pair_outcomes(data_dir), "domain")
    for host, responses in group_by(
        read_rows(data_dir, "page_responses"), "domain"
    ).items():
        statuses = [response["http_status"] for response in responses]
        pairs = pairs_by_host[host]
        results = [pair["result"] for pair in pairs]
        attempt_counts = [
            pair["attempt"] + 1 for pair in pairs if pair["attempt"] is not None
        ]
        yield (
            *host,
            len(statuses),
            statuses.count(403),
            statuses.count(429) + statuses.count(503),
            statuses.count(None),
            len(pairs),
            *map(results.count, ["fetched", "not_found", "failed_all_attempts"]),
            sum(pair["outcome"] == "payload" for pair in pairs),
            mean(attempt_counts) if attempt_counts else None,
        )


@parametrize_queries(
    (queries.extract_scripts, scripts),
    (queries.extract_product_payload, pattern_payloads),
    (queries.extract_payload_fallback, fallback_payloads),
    (queries.project_product_fields, product_fields),
    (queries.extract_page_title, titles),
    (queries.crawl_run, plain_pages.run_outcomes),
    (queries.crawl_host_health, host_health),
    (steps.classified_pairs, plain_pages.pair_outcomes),
    (steps.stored_records, stored_records),
)
def test_query_matches_python_reference(spark, data_dir, query, expected):
    assert_rows(query(spark, data_dir), expected(data_dir))


def test_edge_case_pages_cover_all_patterns_and_fallback(odd_dir):
    assert {
        pattern_number for _, _, pattern_number, _ in pattern_payloads(odd_dir)
    } == set(range(1, 9))
    assert fallback_payloads(odd_dir)


@pytest.mark.parametrize("pattern", extraction.PAYLOAD_PATTERNS)
def test_remove_backtracking_preserves_matches(pattern):
    tokens = [
        "var react_data = ",
        "window.react_data=",
        "var a=",
        "window.b =",
        "=",
        "\n",
        ";",
    ]
    tokens += ['"product_id"', '"product_id": 12', '"name"', '"price"', '"sku"']
    tokens += ['"attribute_set_id"'] + ["{", "}", "};"] * 3
    rng, match_count = random.Random(1), 0
    for _ in range(3_000):
        script = "".join(rng.choices(tokens, k=40))
        expected = re.findall(pattern, script, re.DOTALL)
        actual = re.findall(extraction.remove_backtracking(pattern), script, re.DOTALL)
        assert [text for text in actual if text] == expected
        match_count += len(expected)
    assert match_count > 100


def make_page_html(script):
    return f'<title>Shop</title><script type="text/javascript">{script}</script>'


def test_large_adversarial_pages_are_fully_parsed_within_time_limit(spark):
    # Synthetic pages that cause quadratic runtime or deep recursion in backtracking regexes.
    payload = 'var react_data = {"sku":"last"};'
    bodies = [
        make_page_html('a={"price":1,"product_id":2,"sku":3 ' * 30_000)
        + make_page_html(payload),
        make_page_html("{" + "{a}" * 200_000 + "}") + make_page_html(payload),
        "<li>" * 200_000
        + f"<script {'a=b ' * 100_000}></script>"
        + make_page_html(payload),
        make_page_html('={"price"' * 100_000) + "<script><!--" * 50_000,
    ]
    rows = [
        (n, "a.test", "1", 0, 200, START_TIME, html) for n, html in enumerate(bodies)
    ]
    responses_df = make_dataframe(spark, "page_responses", rows)
    started_at = time.monotonic()
    extracted_df = extraction.extract_product_fields(responses_df).select(
        "response_id", "sku"
    )
    assert_rows(extracted_df, [(0, "last"), (1, "last"), (2, "last")])
    assert_rows(
        extraction.extract_page_titles(responses_df).select("page_title"),
        [("Shop",)] * 4,
    )
    assert time.monotonic() - started_at < 60


@pytest.fixture
def small_crawl(spark, tmp_path):
    """Return a CSV-backed frontier of six products on one host, synthetic responses and a store."""
    (tmp_path / "hosts.csv").write_text("domain\na.test\n")
    (tmp_path / "ids.csv").write_text("product_id\n01\n2\n3\n4\n5\n6\n01\n")
    product_html = make_page_html(
        'var react_data = {"qty": 1.50, "name": "Ros\\u00e9", "product_id": 1, "x": 0};'
    )
    responses_by_product = {
        "01": [(403, None), (429, None), (200, product_html)],
        "2": [(200, make_page_html(""))],
        "3": [(None, None), (404, None), (200, product_html)],
        "4": [(503, None)] * 5,
        "5": [(500, None)] * 5 + [(200, product_html)],
    }
    rows = [
        (
            int(product_id) * 10 + attempt,
            "a.test",
            product_id,
            attempt,
            status,
            START_TIME,
            html,
        )
        for product_id, attempts in responses_by_product.items()
        for attempt, (status, html) in enumerate(attempts)
    ]
    frontier = Frontier.from_csv(spark, f"{tmp_path}/hosts.csv", f"{tmp_path}/ids.csv")
    return (
        frontier,
        make_dataframe(spark, "page_responses", rows),
        run.CrawlStore.at(spark, str(tmp_path)),
    )


def test_crawl_saves_full_records_and_ledger_reset_preserves_them(small_crawl):
    frontier, responses_df, store = small_crawl
    result = run.run_crawl(
        frontier, responses_df, store, datetime.fromtimestamp(1e9 + 0.5, UTC)
    )

    assert_rows(result.summary, [(6, 0, 3, 2, 1)])
    saved_files = {
        row.file_name: row.file_text for row in store.records.read().collect()
    }
    assert saved_files.pop("a.test_01.json") == (
        '{"product_id":1,"name":"Rosé","qty":1.50,"_metadata":'
        '{"extraction_timestamp":1000000000.500000,'
        '"fields_extracted":2,"total_fields_available":4}}'
    )
    assert json.loads(saved_files.pop("a.test_2.json")) == {
        "url": "https://a.test/catalog/product/view/id/2",
        "domain": "a.test",
        "product_id": "2",
        "status": "no_react_data",
        "page_title": "Shop",
        "page_size": len(make_page_html("")),
        "timestamp": 1e9 + 0.5,
    }
    assert [json.loads(text)["status"] for text in saved_files.values()] == [
        "not_found"
    ]
    pending_df = frontier.pending(store.ledger.read()).select(
        "product_id", "last_status"
    )
    assert_rows(pending_df, [("4", "failed"), ("5", "failed"), ("6", None)])

    assert ledger.reset_ledger(store.ledger) == {"success": 3, "failed": 2, "total": 5}
    assert ledger.reset_ledger(store.ledger) == {"total": 0}
    assert frontier.pending(store.ledger.read()).count() == 6
    assert store.records.read().count() == 3


def test_crawl_resumes_after_interruption_before_ledger_upsert(
    small_crawl, monkeypatch
):
    frontier, responses_df, store = small_crawl
    original_upsert = KeyedTable.upsert

    def fail_ledger_upsert(table, changes):
        if table is store.ledger:
            raise InterruptedError
        original_upsert(table, changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_ledger_upsert)
        run.run_crawl(frontier, responses_df, store)
    assert (store.records.read().count(), store.ledger.read().count()) == (3, 0)

    run.run_crawl(frontier, responses_df, store)
    rerun_result = run.run_crawl(frontier, responses_df, store)
    assert (store.records.read().count(), store.ledger.read().count()) == (3, 5)
    assert_rows(rerun_result.summary, [(6, 3, 3, 2, 1)])


def test_exact_field_count_includes_all_extracted_fields(small_crawl):
    _, responses_df, _ = small_crawl
    counts_df = extraction.extract_product_fields(
        responses_df, exact_field_count=True
    ).select("fields_extracted")
    assert_rows(counts_df.distinct(), [(3,)])


def test_payload_coverage_includes_extraction_timestamp(spark, data_dir):
    coverage_df = steps.compute_payload_coverage(
        spark, data_dir, datetime.fromtimestamp(1e9 + 0.5, UTC)
    )
    expected = [
        row | {"extraction_timestamp": 1e9 + 0.5} for row in product_fields(data_dir)
    ]
    assert_rows(coverage_df, expected)


def test_only_terminal_responses_of_pending_pairs_are_parsed(
    spark, small_crawl, monkeypatch
):
    parsed_page_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_page(html):
        parsed_page_count.add(1)
        return html

    def with_payload_spy(pages_df):
        instrumented_df = pages_df.withColumn(
            "html", count_page.asNondeterministic()("html")
        )
        return extraction.with_payload(instrumented_df)

    monkeypatch.setattr(records, "with_payload", with_payload_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for _ in range(2):
            run.run_crawl(*small_crawl)
            assert parsed_page_count.value == 2


def test_pair_stays_pending_when_record_cannot_be_built(small_crawl, monkeypatch):
    frontier, _, store = small_crawl
    monkeypatch.setattr(
        records, "compact_document", lambda *_, **__: F.lit(None).cast("string")
    )
    run.run_crawl(*small_crawl)
    assert_rows(store.records.read().select("product_id"), [("2",), ("3",)])
    pending_df = frontier.pending(store.ledger.read()).filter("product_id = '01'")
    assert_rows(pending_df.select("last_status"), [("error",)])
