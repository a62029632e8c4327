"""Tests that jobs succeed and report zeros on empty tables, such as those of a new shop."""

import pytest

from shopmill import commands
from shopmill.plans.catalog import queries as catalog
from shopmill.plans.crawl import queries as crawl
from shopmill.plans.discovery import queries as discovery
from shopmill.plans.documents import queries as documents
from shopmill.plans.predictions import queries as predictions
from shopmill.plans.warehouse import queries as warehouse
from shopmill.streaming import queries as streams
from tests.support.tables import write_tables

JOBS = [
    *commands.REPORTS.values(),
    discovery.storefront_hosts,
    discovery.product_id_shards,
    discovery.merge_new_hosts,
    crawl.crawl_pending_work,
    crawl.crawl_run_summary,
    crawl.ledger_stats,
    crawl.reset_ledger,
    catalog.load_page_files,
    catalog.export_catalog,
    catalog.build_catalog,
    documents.export_collections,
    documents.export_schemaless_collections,
    documents.archive_event_log,
    documents.compact_jsonl,
    documents.discover_event_fields,
    documents.event_field_profile,
    documents.load_raw_events,
    documents.documents_to_daily_sales,
    warehouse.total_revenue,
    warehouse.daily_avg_quantity,
    warehouse.daily_avg_orders,
    warehouse.fact_incremental_merge,
    predictions.product_recommendations,
    predictions.session_purchase_propensity,
    predictions.daily_order_forecast,
    streams.stream_event_ingest,
    streams.stream_product_discovery,
    streams.stream_fact_sales,
    streams.stream_visitor_sessions,
]

SUMMARY_ROW_COUNTS = {
    "crawl_run_summary": 1,
    "ledger_stats": 1,
    "export_collections": 14,
    "total_revenue": 1,
    "daily_avg_orders": 1,
    "revenue_by_place_rollup": 1,
    "revenue_by_correction": 6,
    "fact_orphan_keys": 4,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    assert len(rows) == SUMMARY_ROW_COUNTS.get(job.__name__, 0)
    assert not any(value for row in rows for value in row if not isinstance(value, str))
