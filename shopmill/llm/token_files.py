"""Binary token files: a flat array of token ids with an Elias-Fano index of document offsets.

When the files in a folder are sorted by name, their documents are in ascending `doc_id` order.
Each file has four sections:

    ids         little-endian unsigned integers from byte 0, so a trainer can memory-map them
    boundaries  the start offset of each document plus the final end offset, Elias-Fano encoded
    doc ids     non-null document ids, Elias-Fano encoded; documents with a null id come first
    footer      the byte sizes of these three sections, the token id width, and a file signature
"""

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmill.llm.arrays import lengths_to_offsets, batch_slices
from shopmill.llm.corpus import limit_arrow_batch_bytes
from shopmill.llm.elias_fano import EliasFano
from shopmill.llm.task_files import list_files, create_folder, open_file, part_file
from shopmill.llm.tokenising import CachingEncoder

END_ID = 0
TEXT_BYTES_PER_FILE = 128 * 1024**2

_SUFFIX = ".tokens"
_FOOTER = "<QQQB7s"
_SIGNATURE = b"EFTOK01"
_BYTES_PER_BATCH = 4 * 1024**2
_TOKENS_PER_BATCH = 2 * 1024**2


class TokenFile:
    """Random-access reader for a token file. Only the encoded indexes are held in memory."""

    def __init__(self, stream: BinaryIO):
        stream.seek(-struct.calcsize(_FOOTER), os.SEEK_END)
        id_bytes, *index_sizes, id_width, signature = struct.unpack(
            _FOOTER, stream.read()
        )
        if signature != _SIGNATURE:
            raise ValueError("This is not a complete token file.")
        stream.seek(id_bytes)
        self.boundaries, self._doc_ids = (
            EliasFano.from_bytes(stream.read(n)) for n in index_sizes
        )
        self._stream = stream
        self._dtype = np.dtype(f"<u{id_width}")
        self.tokens = id_bytes // id_width

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return a document's token ids, including the end-of-document token."""
        return self.between(*self.boundaries.take([index, index + 1]))

    def between(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the offset range `[start, end)`."""
        self._stream.seek(start * self._dtype.itemsize)
        return np.frombuffer(
            self._stream.read((end - start) * self._dtype.itemsize), self._dtype
        )

    def doc_ids(self) -> pa.Array:
        """Return the document ids in file order, including nulls."""
        non_null_ids = pa.array(self._doc_ids.take(np.arange(self._doc_ids.count)))
        return pa.concat_arrays(
            [pa.nulls(len(self) - len(non_null_ids), pa.int64()), non_null_ids]
        )


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> int:
    """Tokenize each document, append `end_id`, write to a new folder and return the token count.

    Null text is treated as empty and produces only `end_id`. Null document ids sort first. Rows
    with duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty
    input produces an empty folder. The tokenizer file only needs to exist on the driver.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
    folder = create_folder(spark, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            # Disable tokenizer threads because Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            with part_file(folder, _SUFFIX) as stream:
                num_tokens = _write(
                    stream,
                    chain([first], batches),
                    CachingEncoder(tokenizer_json),
                    end_id,
                    dtype,
                )
            yield pa.record_batch({"tokens": [num_tokens]})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_files = max(
        text_bytes // text_bytes_per_file, spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with limit_arrow_batch_bytes(spark, _BYTES_PER_BATCH):
        return (
            sorted_df.mapInArrow(write_partition, "tokens long")
            .agg(F.sum("tokens"))
            .first()[0]
            or 0
        )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return _read_documents(spark, location, "ids array<int>", to_list_array)


def read_token_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Like `read_token_files`, but return the CRC-32 of the ids encoded as little-endian uint32."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids_uint32 = ids.astype("<u4")
        return pa.array(
            [zlib.crc32(ids_uint32[start:end]) for start, end in pairwise(offsets)]
        )

    return _read_documents(spark, location, "ids_crc32 long", compute_checksums)


def _write(
    stream: BinaryIO,
    batches: Iterator[pa.RecordBatch],
    encoder: CachingEncoder,
    end_id: int,
    dtype: np.dtype,
) -> int:
    lengths, doc_ids = [], []
    for batch in batches:
        doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
        ids, offsets = encoder.encode(batch["text"])
        stream.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
        lengths.append(np.diff(offsets) + 1)
    boundaries = lengths_to_offsets(np.concatenate(lengths))
    indexes = [
        EliasFano.encode(arr).to_bytes()
        for arr in (boundaries, np.concatenate(doc_ids))
    ]
    sizes = [boundaries[-1] * dtype.itemsize, *map(len, indexes)]
    stream.write(
        b"".join(indexes) + struct.pack(_FOOTER, *sizes, dtype.itemsize, _SIGNATURE)
    )
    return int(boundaries[-1])


def _read_documents(
    spark: SparkSession,
    location: str,
    column_ddl: str,
    convert: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    column_names = ["doc_id", "start", "n_tokens", column_ddl.split()[0]]

    def count_tokens(uris: pa.Array) -> pa.Array:
        return pa.array([file.tokens for file in _open_token_files(uris)], pa.int64())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, file_offset in zip(
                _open_token_files(batch["uri"]), batch["first"].to_pylist()
            ):
                doc_ids = file.doc_ids()
                boundaries = file.boundaries.take(np.arange(len(file) + 1))
                for chunk in batch_slices(boundaries, _TOKENS_PER_BATCH):
                    offsets = boundaries[chunk.start : chunk.stop + 1]
                    values = convert(
                        file.between(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    columns = [
                        doc_ids[chunk],
                        file_offset + offsets[:-1],
                        np.diff(offsets),
                        values,
                    ]
                    yield pa.record_batch(columns, names=column_names)

    files = list_files(spark, location, f"*{_SUFFIX}")
    token_counts = files.withColumn("tokens", F.arrow_udf(count_tokens, "long")("uri"))
    # The unpartitioned window is no larger than the file listing: one row per file.
    file_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files_with_offsets = token_counts.withColumn("first", file_offset)
    repartitioned = files_with_offsets.repartition(max(len(files.inputFiles()), 1))
    return repartitioned.mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, {column_ddl}"
    )


def _open_token_files(uris: pa.Array) -> Iterator[TokenFile]:
    for uri in uris.to_pylist():
        with open_file(uri) as stream:
            yield TokenFile(stream)
