"""WARC fixity tests using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import io
import random
import shutil
from datetime import datetime
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmill.llm import fixity, warc
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows

EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "https://example.com/a b\r\nX: y", ""),
    (2, "https://example.com/é", "\r\n\r\nWARC/1.1\r\n😀"),
    (2, "https://example.com/é", "\r\n\r\nWARC/1.1\r\n😀"),
    (3, "https://example.com/long", random.Random(0).randbytes(200_000).hex()),
]
PAGES = EDGE_CASE_PAGES + [
    (n, f"https://example.com/{n}", generate_text(n, 300)) for n in range(10, 900)
]
SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "primary copy"
    pages = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA)).repartition(
        6
    )
    assert warc.write_warc(pages, str(archive_dir), datetime(2024, 1, 1)) == len(PAGES)
    return archive_dir


@pytest.fixture(scope="module")
def trees(spark, archive):
    return fixity.MerkleTrees.build(spark, str(archive), f"{archive} trees")


def read_extents(data):
    return list(warc.iter_extents(io.BytesIO(data)))


def test_each_page_round_trips_as_separate_gzip_member(archive):
    bodies, record_ids = [], set()
    for file in archive.iterdir():
        data = file.read_bytes()
        for extent in read_extents(data):
            record = gzip.decompress(data[extent.offset :][: extent.length])
            header, _, body = record.partition(b"\r\n\r\n")
            assert (
                extent.sound
                and header.startswith(b"WARC/1.1\r\n")
                and b"\r\nX:" not in header
            )
            bodies.append(body.removesuffix(b"\r\n\r\n").decode())
            record_ids.add(extent.record_id)
    assert sorted(bodies) == sorted(html or "" for *_, html in PAGES)
    assert len(record_ids) == len(PAGES)


def test_merkle_roots_match_python_reference(archive, trees):
    def sha256_hex(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest().upper()

    expected = []
    for file in archive.iterdir():
        leaves = read_extents(file.read_bytes())
        nodes = [
            (e.offset, sha256_hex("leaf", f"{e.offset:X}", e.digest.hex().upper()))
            for e in leaves
        ]
        for bits in (16, 22, 28, 63):
            groups = [
                list(group) for _, group in groupby(nodes, lambda node: node[0] >> bits)
            ]
            nodes = [
                (group[0][0], sha256_hex("node", *(digest for _, digest in group)))
                for group in groups
            ]
        expected.append((file.name, nodes[0][1].lower()))
    assert_rows(trees.roots(), expected)


def test_audit_locates_each_corruption_type(spark, archive, trees, tmp_path):
    replica = shutil.copytree(
        archive, tmp_path / "replica", ignore=lambda _, names: [max(names)]
    )
    bit_flip_file, truncated_file, shifted_file, rewritten_file, _ = sorted(
        replica.iterdir()
    )
    expected = []

    def expect_finding(file, side, extent, finding, shift=0, length=None):
        expected.append(
            (file.name, side, extent.offset + shift, length or extent.length, finding)
        )

    data = bytearray(bit_flip_file.read_bytes())
    corrupted_extent = read_extents(data)[100]
    data[corrupted_extent.offset + corrupted_extent.length // 2] ^= 1
    bit_flip_file.write_bytes(data)
    expect_finding(bit_flip_file, "primary", corrupted_extent, "only_copy")
    expect_finding(bit_flip_file, "replica", corrupted_extent, "unreadable")

    *_, truncated_extent, missing_extent = read_extents(truncated_file.read_bytes())
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: truncated_extent.offset + 20]
    )
    expect_finding(truncated_file, "replica", truncated_extent, "unreadable", length=20)
    expect_finding(truncated_file, "primary", truncated_extent, "only_copy")
    expect_finding(truncated_file, "primary", missing_extent, "only_copy")

    data = shifted_file.read_bytes()
    last_extent = read_extents(data)[-1]
    shifted_file.write_bytes(
        data[: last_extent.offset] + b"stray" + data[last_extent.offset :]
    )
    expect_finding(shifted_file, "replica", last_extent, "unreadable", length=5)
    expect_finding(shifted_file, "primary", last_extent, "moved")
    expect_finding(shifted_file, "replica", last_extent, "moved", shift=5)

    data = rewritten_file.read_bytes()
    last_extent = read_extents(data)[-1]
    altered_record = gzip.compress(
        gzip.decompress(data[last_extent.offset :]).replace(b"2024-", b"2023-", 1)
    )
    rewritten_file.write_bytes(data[: last_extent.offset] + altered_record)
    expect_finding(rewritten_file, "primary", last_extent, "altered")
    expect_finding(
        rewritten_file, "replica", last_extent, "altered", length=len(altered_record)
    )

    missing_file = max(archive.iterdir())
    for extent in read_extents(missing_file.read_bytes()):
        expect_finding(missing_file, "primary", extent, "only_copy")

    replica_trees = fixity.MerkleTrees.build(spark, str(replica), f"{tmp_path}/trees")
    findings = fixity.audit_replicas(trees, replica_trees)
    assert_rows(findings.drop("record_id", "target_uri"), expected)
    assert all(
        row["record_id"]
        for row in collect_rows(findings.filter("finding != 'unreadable'"))
    )


def test_audit_short_circuits_when_roots_match(spark, trees, tmp_path):
    root_partition = f"level={len(fixity.LEVEL_BITS) - 1}"
    shutil.copytree(f"{trees.location}/{root_partition}", tmp_path / root_partition)
    assert fixity.audit_replicas(
        trees, fixity.MerkleTrees(spark, str(tmp_path))
    ).isEmpty()


def test_empty_archive_has_no_findings(spark, tmp_path):
    assert (
        warc.write_warc(
            spark.createDataFrame([], SCHEMA), f"{tmp_path}/a", datetime.now()
        )
        == 0
    )
    empty_trees = fixity.MerkleTrees.build(spark, f"{tmp_path}/a", f"{tmp_path}/trees")
    assert fixity.audit_replicas(empty_trees, empty_trees).isEmpty()


VALID_RECORD = gzip.compress(b"WARC/1.0\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n")
TRUNCATED_RECORD = gzip.compress(b"WARC/1.0\r\nContent-Length: 3\r\n\r\nhi\r\n\r\n")


@given(
    st.lists(
        st.sampled_from(
            [
                VALID_RECORD,
                TRUNCATED_RECORD,
                VALID_RECORD[:-9],
                VALID_RECORD[:3],
                b"x",
                b"y" * 65_530,
            ]
        )
    )
)
def test_reader_recovers_after_corrupt_data(chunks):
    extents = read_extents(b"".join(chunks))
    offset = 0
    for extent in extents:
        assert extent.offset == offset
        offset += extent.length
    assert offset == sum(map(len, chunks))
    assert sum(extent.sound for extent in extents) == chunks.count(VALID_RECORD)
