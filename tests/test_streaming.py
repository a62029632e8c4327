"""Test that each streaming query matches its batch equivalent regardless of input order or batching."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.documents.load import RawEventTable
from shopmill.plans.warehouse import sql as warehouse_sql
from shopmill.session import session_settings
from shopmill.sources.keyed_table import KeyedTable
from shopmill.sources.tables import read_table, stream_files
from shopmill.streaming import behaviour, crawl, queries, sql, warehouse
from shopmill.streaming.outputs import Output
from tests.support import plain_json, plain_pages
from tests.support.compare import assert_matches_sql, assert_rows, parametrize_queries
from tests.support.tables import START_TIME, make_arrow_table, make_event, read_rows


@parametrize_queries(
    (queries.stream_fact_sales, warehouse_sql.FACT_SALES_ORDER),
    (queries.stream_dim_user, warehouse_sql.DIM_USER),
    (queries.stream_product_discovery, sql.CRAWL_QUEUE),
    (queries.stream_ledger_state, sql.LEDGER_STATE),
    (queries.stream_hourly_traffic, sql.HOURLY_TRAFFIC),
    (queries.stream_visitor_sessions, sql.SESSION_COUNTS),
    (queries.stream_cart_conversion, sql.CART_CONVERSIONS),
)
def test_query_matches_sql(spark, sample_dir, query, expected):
    assert_matches_sql(query(spark, sample_dir), sample_dir, expected)


def ingested_lines(data_dir):
    events = {row["line_id"]: row for row in plain_json.typed_events(data_dir)}
    for line in read_rows(data_dir, "event_documents"):
        row = events.get(line["line_id"], {})
        cart = row.get("cart_products")
        yield (
            line["line_id"],
            "loaded" if row else "quarantined",
            *map(row.get, ["_id", "collection", "time_stamp"]),
            None if cart is None else len(cart),
        )


@parametrize_queries(
    (queries.stream_event_ingest, ingested_lines),
    (queries.stream_page_records, plain_pages.decided_pairs),
)
def test_query_matches_plain_python(spark, sample_dir, query, expected):
    assert_rows(query(spark, sample_dir), expected(sample_dir))


class FileStreamFeeder:
    """Write batches of raw table rows as files and restart the stream to process each set of files."""

    def __init__(self, spark, base_dir, table, start):
        self.spark = spark
        self.table = table
        self.start = start
        self.inbox = Path(base_dir, "inbox")
        self.output = Output(f"{base_dir}/output")
        self.inbox.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            file_index = len(list(self.inbox.iterdir()))
            pq.write_table(
                make_arrow_table(self.table, rows), self.inbox / f"{file_index}.parquet"
            )
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            stream = stream_files(
                self.spark, str(self.inbox), self.table, files_per_batch=1
            )
            return self.start(stream, self.output).result()

    def deliver_shuffled(self, data_dir):
        """Stream the whole table in random order as three batches, restarting after the first."""
        rows = read_rows(data_dir, self.table)
        random.Random(2).shuffle(rows)
        self.deliver(rows[0::3])
        return self.deliver(rows[1::3], rows[2::3])


@pytest.mark.parametrize(
    "table, start, expected",
    [
        ("shop_events", warehouse.maintain_users, warehouse_sql.DIM_USER),
        ("shop_events", behaviour.count_hourly_traffic, sql.HOURLY_TRAFFIC),
        ("shop_events", behaviour.maintain_sessions, sql.SESSION_COUNTS),
        ("shop_events", behaviour.match_conversions, sql.CART_CONVERSIONS),
        ("crawl_ledger", crawl.maintain_ledger, sql.LEDGER_STATE),
    ],
    ids=["users", "traffic", "sessions", "conversions", "ledger"],
)
def test_stream_handles_out_of_order_batches_and_restart(
    spark, odd_dir, tmp_path, table, start, expected
):
    result = FileStreamFeeder(spark, tmp_path, table, start).deliver_shuffled(odd_dir)
    assert_matches_sql(result, odd_dir, expected)


def test_fact_table_from_out_of_order_batches(spark, odd_dir, tmp_path):
    def start(events, sink):
        lookups = (
            read_table(spark, odd_dir, name)
            for name in ("ip_locations", "exchange_rates")
        )
        return warehouse.maintain_fact(events, *lookups, sink)

    result = FileStreamFeeder(spark, tmp_path, "shop_events", start).deliver_shuffled(
        odd_dir
    )
    assert_matches_sql(result, odd_dir, warehouse_sql.FACT_SALES_ORDER)


def test_crawl_queue_from_out_of_order_batches(spark, odd_dir, tmp_path):
    def start(events, sink):
        return crawl.queue_new_products(
            events, Frontier.from_tables(spark, odd_dir), sink
        )

    result = FileStreamFeeder(spark, tmp_path, "shop_events", start).deliver_shuffled(
        odd_dir
    )
    assert_matches_sql(result, odd_dir, sql.CRAWL_QUEUE)


def test_page_records_from_out_of_order_batches(spark, odd_dir, tmp_path):
    feeder = FileStreamFeeder(
        spark, tmp_path, "page_responses", crawl.maintain_page_records
    )
    result = feeder.deliver_shuffled(odd_dir).select(
        "domain", "product_id", "response_id", "outcome"
    )
    assert_rows(result, plain_pages.decided_pairs(odd_dir))


def test_raw_events_from_out_of_order_batches(spark, odd_dir, tmp_path):
    feeder = FileStreamFeeder(
        spark, tmp_path, "event_documents", warehouse.ingest_events
    )
    result = RawEventTable(feeder.deliver_shuffled(odd_dir))
    assert_rows(result.events, plain_json.typed_events(odd_dir))
    documents = plain_json.dumped_documents(odd_dir)
    lines = read_rows(odd_dir, "event_documents")
    assert_rows(
        result.quarantine, [line for line in lines if line["line_id"] not in documents]
    )


def test_stream_with_trigger_interval_is_readable_while_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    entries = stream_files(spark, f"{tmp_path}/inbox", "crawl_ledger")
    stream = crawl.maintain_ledger(
        entries, Output(f"{tmp_path}/output", "100 milliseconds")
    )
    try:
        for entry_id, status in enumerate(["failed", "success"]):
            file = tmp_path / f"{entry_id}.parquet"
            pq.write_table(
                make_arrow_table("crawl_ledger", [(entry_id, "a.test", "1", status)]),
                file,
            )
            file.rename(tmp_path / "inbox" / file.name)
            # The first call may return after a trigger that started before the file arrived.
            stream.query.processAllAvailable()
            stream.query.processAllAvailable()
            assert_rows(stream.read().select("status"), [(status,)])
    finally:
        stream.query.stop()


def test_conflicting_user_stays_deleted_when_original_email_reappears(spark, tmp_path):
    def make_user_batch(email):
        return [make_event("search", user_id_db="7", email_address=email)]

    feeder = FileStreamFeeder(spark, tmp_path, "shop_events", warehouse.maintain_users)
    assert_rows(
        feeder.deliver(make_user_batch("a@example.com")), [(7, "a@example.com")]
    )
    assert_rows(
        feeder.deliver(make_user_batch(None), make_user_batch("a@example.com")), []
    )


def test_late_event_merges_sessions_exactly_once_on_batch_replay(
    spark, tmp_path, monkeypatch
):
    feeder = FileStreamFeeder(
        spark, tmp_path, "shop_events", behaviour.maintain_sessions
    )
    result = feeder.deliver([make_event("search", 0), make_event("search", 3_600)])
    assert_rows(result.select("event_count"), [(1,), (1,)])

    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        feeder.deliver([make_event("search", 1_800)])
    assert_rows(
        feeder.deliver([make_event("search", ip=None)]).select("event_count"), [(3,)]
    )


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path, "crawl_ledger", crawl.maintain_ledger)
    feeder.deliver([(1, "a.test", "1", "failed")])
    shutil.copytree(tmp_path / "output/table", tmp_path / "restored/table")
    feeder.output = Output(f"{tmp_path}/restored")
    with pytest.raises(Exception, match="another checkpoint"):
        feeder.deliver([(2, "a.test", "1", "success")])


def test_late_events_rewrite_only_affected_sessions(spark, tmp_path):
    seconds_per_day = 86_400
    feeder = FileStreamFeeder(
        spark, tmp_path, "shop_events", behaviour.maintain_sessions
    )
    feeder.deliver(
        [
            make_event("search", n * seconds_per_day, ip)
            for n in range(10)
            for ip in ("a", "b")
        ]
    )
    late_events = [
        make_event("search", 60, "a"),
        make_event("search", 10 * seconds_per_day, "a"),
        make_event("search", 9 * seconds_per_day, "b"),
    ]
    assert feeder.deliver(late_events).count() == 21
    latest_changes = spark.read.parquet(str(max(tmp_path.glob("output/table/0*"))))
    assert_rows(
        latest_changes.select("ip", "event_count"), [("a", 2), ("a", 1), ("b", 2)]
    )


def test_traffic_keys_are_deduplicated_locally_before_single_shuffle(spark, tmp_path):
    burst = [make_event("search") for _ in range(1_000)]
    (tmp_path / "inbox").mkdir()
    pq.write_table(make_arrow_table("shop_events", burst), tmp_path / "inbox/0.parquet")
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "200",
    }
    with session_settings(spark, settings):
        events = stream_files(spark, f"{tmp_path}/inbox", "shop_events")
        stream = behaviour.count_hourly_traffic(events, Output(f"{tmp_path}/output"))
    assert_rows(stream.result(), [(START_TIME, "search", 1_000, 1)])

    operators = stream.query.recentProgress[0].stateOperators
    (dedupe_operator,) = (
        operator for operator in operators if operator.operatorName == "dedupe"
    )
    # Of the visitor's 1,000 duplicate keys, only one from each of the ten Arrow batches is shuffled.
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 9


def test_traffic_handles_duplicate_and_incomplete_events(spark, tmp_path):
    first_event = make_event("search", ip="a")
    null_id_event = make_event("search", ip="b", _id=None)
    rows = [
        *[first_event, null_id_event] * 2,
        make_event("search", 3_600, "a", _id=first_event["_id"]),
        make_event("search", time_stamp=None),
        make_event("search", ip=first_event["_id"]),
        make_event(None, ip=None),
        make_event("Unknown", ip=""),
        make_event("", ip=" "),
        make_event("checkout", ip=None, _id=None),
    ]
    expected = [
        (START_TIME, "search", 2, 3),
        (START_TIME.replace(hour=1), "search", 1, 1),
        (START_TIME, "Unknown", 2, 0),
        (START_TIME, "", 1, 1),
    ]
    feeder = FileStreamFeeder(
        spark, tmp_path, "shop_events", behaviour.count_hourly_traffic
    )
    assert_rows(feeder.deliver([]), [])
    assert_rows(feeder.deliver(rows), expected)
    assert_rows(feeder.deliver(rows[::-1]), expected)
