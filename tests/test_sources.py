"""Test file I/O, keyed tables and scratch storage."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopmill.sources import files, scratch
from shopmill.sources.keyed_table import KeyedTable
from tests.support.compare import assert_rows
from tests.support.tables import make_dataframe, read_part_file_lines

special_character_text = st.text(
    st.sampled_from(list('a,"\\ \t\r\n#é💍\u200f\0')), min_size=1, max_size=5
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    rows=st.lists(
        st.tuples(special_character_text, st.none() | special_character_text),
        min_size=50,
    )
)
def test_csv_round_trip(spark, rows):
    df = make_dataframe(spark, "page_files", rows)
    path = f"{scratch.create_scratch_dir(spark)}/csv"
    files.write_csv(df, path)
    assert_rows(files.read_csv(spark, path, df.schema), rows)


def test_read_key_list_returns_strings_and_validates_header(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("007\n\n7.0\n")
    ids = files.read_key_list(spark, str(tmp_path), "product_id", header=False)
    assert_rows(ids, [("007",), ("7.0",)])
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        files.read_key_list(spark, str(tmp_path), "product_id").collect()


def test_jsonl_preserves_nulls_and_microseconds(spark, tmp_path):
    entry = (1, "é.test", "", None, datetime(2024, 1, 5, 15, 41, 16, 7))
    files.write_jsonl(
        make_dataframe(spark, "crawl_ledger", [entry]).coalesce(1), str(tmp_path)
    )
    ((line,),) = read_part_file_lines(tmp_path)
    assert "é" in line
    assert tuple(json.loads(line).values()) == (
        *entry[:4],
        "2024-01-05T15:41:16.000007",
    )


@pytest.fixture
def stock(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), "item string, count long", ["item"], max_folders=3
    )


def make_stock_changes_df(spark, **counts):
    """Build change records for the stock table. A count of None marks the item as deleted."""
    values = (
        f"('{item}', {count or 0}, {count is None})" for item, count in counts.items()
    )
    return spark.sql(f"VALUES {', '.join(values)}").toDF("item", "count", "_deleted")


def test_keyed_table_returns_latest_rows_across_compaction(spark, stock, tmp_path):
    expected = {}
    for update in [
        {"a": 1, "b": 1},
        {"a": 2},
        {"b": None, "c": 1},
        {"c": None},
        {"b": 5},
    ]:
        stock.upsert(make_stock_changes_df(spark, **update))
        expected = {item: count for item, count in (expected | update).items() if count}
        assert_rows(stock.read(), expected.items())
    assert [folder.name for folder in tmp_path.glob("*snapshot")] == [
        "000000000003-snapshot"
    ]
    assert_rows(stock.read(before=2), [("a", 2), ("b", 1)])


def test_upsert_is_atomic_and_ignores_replayed_versions(spark, stock):
    stock.upsert(make_stock_changes_df(spark, a=1), version=0)
    with pytest.raises((PySparkException, Py4JJavaError), match="executor lost"):
        stock.upsert(
            make_stock_changes_df(spark, a=2).filter(
                F.raise_error("executor lost").isNull()
            )
        )
    assert_rows(stock.read(), [("a", 1)])
    stock.upsert(make_stock_changes_df(spark, a=3), version=1)
    stock.upsert(make_stock_changes_df(spark, a=4), version=1)
    assert_rows(stock.read(), [("a", 3)])


def test_small_upserts_do_not_rewrite_base_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "item string, count long", ["item"], max_folders=6
    )
    table.replace(
        spark.range(50_000).selectExpr("concat('i', id) AS item", "id + 1 AS count")
    )
    snapshot_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    for batch in range(40):
        table.upsert(
            make_stock_changes_df(spark, **{f"i{batch}": -1 if batch % 2 else None})
        )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.3 * snapshot_bytes
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
    assert table.read().count() == 50_000 - 20
    assert_rows(
        table.read().filter("count < 0"), [(f"i{n}", -1) for n in range(1, 40, 2)]
    )


def test_workspace_deletes_only_its_own_tables_on_supersede_and_exit(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    external_df = scratch.materialise(spark.range(1))
    with scratch.Workspace(spark) as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.supersede(first_df.filter("id > 0"))
        assert not input_files_exist(first_df) and second_df.count() == 2
    assert not input_files_exist(second_df) and input_files_exist(external_df)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch.create_scratch_dir(spark)
    second_dir = scratch.create_scratch_dir(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert first_dir.startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
