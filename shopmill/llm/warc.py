"""Read and write WARC files (ISO 28500) with one gzip member per record."""

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm.task_files import list_files, create_folder, open_file, part_file

SUFFIX = ".warc.gz"
# Corrupt byte ranges are split into extents at file offsets that are multiples of this size.
MAX_UNREADABLE_EXTENT_BYTES = 64 * 1024

_GZIP_START, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_READ_BYTES = 16 * 1024
_MAX_HEADER_BYTES = 1024**2
_EXTENT_BATCH_SIZE = 10_000
_BLANK_LINE = b"\r\n\r\n"


class Extent(NamedTuple):
    """A byte range and its SHA-256 digest: either a valid record (`sound`) or corrupt data."""

    offset: int
    length: int
    digest: bytes
    sound: bool = False
    record_id: str | None = None
    target_uri: str | None = None


def write_warc(
    pages: DataFrame, location: str, date: datetime, compression_level: int = 1
) -> int:
    """Write `(page_id, url, html)` rows to a new folder of WARC files and return the record count.

    Writes one file per non-empty partition and one `resource` record per row, including duplicates.
    Null HTML becomes an empty body, null URLs are omitted, and whitespace in URLs is
    percent-encoded. Other columns are ignored. A naive `date` is treated as UTC. Empty input
    produces an empty folder.
    """
    folder = create_folder(pages.sparkSession, location)
    timestamp = f"{date.astimezone(UTC) if date.tzinfo else date:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        with part_file(folder, SUFFIX) as stream:
            for batch in chain([first], batches):
                for record_key, url, body in zip(*batch.to_pydict().values()):
                    record = _serialize_record(record_key, url, body, timestamp)
                    stream.write(zlib.compress(record, compression_level, _GZIP_FORMAT))
                yield pa.record_batch({"records": [len(batch)]})

    record_key = F.concat_ws(
        " ", F.lit(timestamp), F.monotonically_increasing_id(), "page_id", "url"
    )
    body = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(record_key.alias("name"), "url", body.alias("body"))
    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_extents(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per `Extent` in a folder, with its `file`. Each byte is covered exactly once.

    Files are streamed. After corrupt data, reading resumes at the next valid record.
    """
    schema = (
        "file string, offset long, length long, digest binary,"
        " sound boolean, record_id string, target_uri string"
    )
    types = [
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.binary(),
        pa.bool_(),
        pa.string(),
        pa.string(),
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(file["uri"]) as stream:
                rows = ((file["file"], *extent) for extent in iter_extents(stream))
                while batch_rows := list(islice(rows, _EXTENT_BATCH_SIZE)):
                    columns = list(map(pa.array, zip(*batch_rows), types))
                    yield pa.record_batch(columns, names=["file", *Extent._fields])

    return list_files(spark, location, f"*{SUFFIX}").mapInArrow(read_partition, schema)


def iter_extents(stream: BinaryIO) -> Iterator[Extent]:
    """Yield the extents of valid records and corrupt byte ranges in file order."""
    offset, file_size = 0, stream.seek(0, os.SEEK_END)
    while offset < file_size:
        extent = _read_record_at(stream, offset) or _read_corrupt_extent_at(
            stream, offset
        )
        yield extent
        offset += extent.length


def _serialize_record(
    record_key: str, url: str | None, body: bytes, timestamp: str
) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha256:{base64.b32encode(hashlib.sha256(body).digest()).decode()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    lines = [
        "WARC/1.1",
        *(f"{field}: {value}" for field, value in fields.items() if value),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, body, _BLANK_LINE])


def _read_record_at(stream: BinaryIO, offset: int) -> Extent | None:
    """Read the record at `offset`, or return None if its checksum, header or length is invalid."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    hasher = hashlib.sha256()
    header_buffer = b""
    compressed_size = 0
    raw_size = 0
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            return None
        try:
            content = decompressor.decompress(chunk)
        except zlib.error:
            return None
        consumed = len(chunk) - len(decompressor.unused_data)
        hasher.update(chunk[:consumed])
        if len(header_buffer) < _MAX_HEADER_BYTES and _BLANK_LINE not in header_buffer:
            header_buffer += content
        compressed_size = compressed_size + consumed
        raw_size = raw_size + len(content)

    header = header_buffer.partition(_BLANK_LINE)[0]
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    actual_length = str(raw_size - len(header) - 2 * len(_BLANK_LINE))
    declared_length = fields.get("content-length", "none")
    if not version.startswith("WARC/") or declared_length.lstrip(
        "0"
    ) != actual_length.lstrip("0"):
        return None
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return Extent(offset, compressed_size, hasher.digest(), True, *identifiers)


def _read_corrupt_extent_at(stream: BinaryIO, offset: int) -> Extent:
    stream.seek(offset)
    limit = MAX_UNREADABLE_EXTENT_BYTES - offset % MAX_UNREADABLE_EXTENT_BYTES
    data = stream.read(limit + len(_GZIP_START) - 1)
    starts = (
        match.start() for match in re.finditer(_GZIP_START, data) if match.start()
    )
    data = data[
        : next(
            (start for start in starts if _read_record_at(stream, offset + start)),
            limit,
        )
    ]
    return Extent(offset, len(data), hashlib.sha256(data).digest())
