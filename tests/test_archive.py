"""Tests for the event archive's shuffling, deduplication and partitioning."""

import re

import pyarrow.parquet as pq

from shopmill.plans.documents import archive, queries
from shopmill.session import session_settings
from shopmill.sources.tables import read_table
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import START_TIME, make_arrow_table, make_event, write_tables

SECONDS_PER_DAY = 86_400


def archive_and_read_events(spark, base_dir, events):
    raw_dir = write_tables(base_dir / "raw", shop_events=events)
    event_archive = archive.EventArchive(spark, f"{base_dir}/archive")
    event_archive.replace(read_table(spark, raw_dir, "shop_events"))
    return event_archive


def test_full_rows_are_shuffled_and_sorted_once(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        archive, "write_table", lambda df, *_, **__: df.explain("formatted")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        archive_and_read_events(
            spark,
            tmp_path,
            [make_event("search"), make_event("checkout", SECONDS_PER_DAY)] * 2,
        )
    plan_nodes = re.findall(r"\) (Exchange|Sort)\n(Input.*)", capsys.readouterr().out)
    assert [node for node, columns in plan_nodes if "current_url" in columns] == [
        "Exchange",
        "Sort",
    ]


def test_deduplicates_by_id_and_keeps_all_null_id_rows(spark, tmp_path):
    original = make_event("search")
    sparse_event = make_event(None, time_stamp=None, ip=None)
    null_id_events = [
        make_event("search", _id=None),
        make_event(None, time_stamp=None, _id=None),
    ] * 2
    versions = [
        original,
        original | {"ip": "192.0.2.2"},
        original | {"collection": ""},
        original | {"collection": None, "time_stamp": None},
        make_event("search", SECONDS_PER_DAY, _id=original["_id"]),
    ]
    archived_df = archive_and_read_events(
        spark, tmp_path, [*versions, *null_id_events, sparse_event, sparse_event]
    ).read()

    has_original_id = archived_df["_id"].eqNullSafe(original["_id"])
    (retained_row,) = collect_rows(archived_df.filter(has_original_id))
    assert retained_row in make_arrow_table("shop_events", versions).to_pylist()
    assert_rows(
        archived_df.filter(~has_original_id),
        make_arrow_table("shop_events", [*null_id_events, sparse_event]).to_pylist(),
    )


def test_counts_duplicates_with_skewed_ids(spark, tmp_path):
    hot_key_event = make_event("search", cart=[None])
    other_event = make_event("search")
    undated_event = make_event(None, time_stamp=None)
    raw_dir = write_tables(
        tmp_path, shop_events=[hot_key_event] * 2_000 + [other_event, undated_event] * 2
    )
    assert_rows(
        queries.archive_event_log(spark, raw_dir),
        [
            (
                START_TIME.date(),
                "search",
                2,
                2_000,
                hot_key_event["_id"],
                other_event["_id"],
                1,
            ),
            (None, None, 1, 1, undated_event["_id"], undated_event["_id"], 0),
        ],
    )


def test_splits_large_partition_and_writes_small_partition_as_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "MAX_TASK_ROWS", 500)
    small_partition = [make_event("search", second) for second in range(10)]
    large_partition = [make_event("search", SECONDS_PER_DAY) for _ in range(1_000)] * 2
    large_partition += [
        make_event("search", SECONDS_PER_DAY + second, _id=None)
        for second in range(2_000)
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            archive_and_read_events(spark, tmp_path, small_partition + large_partition)
            .read()
            .count()
            == 3_010
        )

    def get_file_row_counts(event_date):
        files = tmp_path.glob(f"archive/event_date={event_date}/*/*.parquet")
        return [pq.read_metadata(file).num_rows for file in files]

    assert get_file_row_counts("2024-01-01") == [10]
    assert max(get_file_row_counts("2024-01-02")) <= 500
