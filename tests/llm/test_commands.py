"""End-to-end tests for the corpus CLI commands, using files for input and output."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shopmill import cli
from shopmill.llm import commands
from shopmill.llm.token_files import read_token_files
from tests.support.compare import assert_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that expands `@` to `tmp_path` and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda command_line: cli.main(
        command_line.replace("@", f"{tmp_path}/").split(), commands
    )


@pytest.mark.parametrize(
    "command", ["filter-quality", "drop-near-duplicates", "decontaminate"]
)
def test_filter_commands_retain_most_documents(
    spark, run, sample_dir, tmp_path, command
):
    assert run(f"{command} {sample_dir} @out") == 0
    assert 700 < spark.read.parquet(f"{tmp_path}/out").select("text").count() < 1_000


@pytest.mark.parametrize("command", ["remove-repeats", "scan-licences", "scan-secrets"])
def test_scan_commands_write_one_row_per_document(
    spark, run, sample_dir, tmp_path, command
):
    assert run(f"{command} {sample_dir} @out") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id"), zip(range(1_000))
    )


def test_mixed_documents_are_sharded_in_order_and_tokenised(
    spark, run, sample_dir, tmp_path
):
    (tmp_path / "weights.csv").write_text("source,weight\nsrc1,1\nsrc2,1\n")
    assert (
        run(f"mix-sources {sample_dir} @documents.parquet --weights @weights.csv") == 0
    )
    assert run("shard @ @shards --shards 3") == run("write-tokens @ @ids") == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards").groupBy("source").count(),
        [("src1", 150), ("src2", 150)],
    )
    shard_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/*/part-*")
    ]
    assert len(shard_slots) == 3 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )
    assert read_token_files(spark, f"{tmp_path}/ids").count() == 300


def test_audit_fails_after_archive_is_modified(run, sample_dir, tmp_path):
    assert (
        run(f"archive-pages {sample_dir} @warc")
        == run("hash-archive @warc @before")
        == 0
    )
    assert run("audit-archive @before @before @nothing") == 0
    # Truncate the file to simulate corruption.
    (file,) = (tmp_path / "warc").iterdir()
    file.write_bytes(file.read_bytes()[:-1])
    assert run("hash-archive @warc @after") == 0
    assert run("audit-archive @before @after @findings") == 1
    with pytest.raises(PySparkException, match="already exists"):
        run("audit-archive @before @before @findings")
