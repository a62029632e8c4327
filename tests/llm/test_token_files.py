import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmill.llm import queries, token_files
from shopmill.llm.elias_fano import EliasFano
from shopmill.llm.tokenising import CachingEncoder
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,'as1é語😀-\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingEncoder(tokenizer.to_str())


def compute_expected_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), max_size=40).map(
        sorted
    )
)
def test_elias_fano_round_trips_sorted_values(values):
    restored = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert restored.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_encoded_size_is_near_optimal():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 2_000, 100_000)
    lengths[50_000] = 10**8
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets).to_bytes()
    assert 8 * len(encoded) / len(offsets) <= 2.2 + math.log2(
        offsets[-1] / len(offsets)
    )
    indexes = rng.permutation(len(offsets))
    assert (EliasFano.from_bytes(encoded).take(indexes) == offsets[indexes]).all()


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indexes():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).take([2])


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none()
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [compute_expected_token_ids(tokenizer, text) for text in texts]


def test_sample_tokens_are_stored_in_doc_id_order(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*compute_expected_token_ids(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k", 0), ("word_bpe_49k", 70_000)]
)
def test_edge_case_rows_round_trip(spark, tmp_path, name, end_id):
    tokenizer_path = Path(token_files.default_tokenizer()).with_stem(name)
    output_dir = f"{tmp_path}/a b%20é"
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    tokens_written = token_files.write_token_files(
        docs_df, output_dir, str(tokenizer_path), end_id
    )
    rows = collect_rows(
        token_files.read_token_files(spark, output_dir).orderBy("start")
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [
        (doc_id, [*compute_expected_token_ids(tokenizer, text), end_id])
        for doc_id, text, _ in make_edge_case_rows()
    ]
    actual = [(row["doc_id"], row["ids"]) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    end_offsets = np.cumsum([row["n_tokens"] for row in rows]).tolist()
    assert [*(row["start"] for row in rows), tokens_written] == [0, *end_offsets]


def test_reads_single_document_without_spark(spark, tmp_path, tokenizer):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(200)]
    )
    token_files.write_token_files(
        docs_df, f"{tmp_path}/ids", token_files.default_tokenizer()
    )
    path = max(tmp_path.glob("ids/*"))
    with path.open("rb") as stream:
        token_file = token_files.TokenFile(stream)
        doc_id = token_file.doc_ids()[3].as_py()
        assert token_file[3].tolist() == [
            *compute_expected_token_ids(tokenizer, generate_text(doc_id, doc_id)),
            0,
        ]
    path.write_bytes(path.read_bytes()[:-1])
    with path.open("rb") as stream, pytest.raises(ValueError):
        token_files.TokenFile(stream)


def test_empty_input_writes_empty_directory_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        f"{tmp_path}/ids",
        token_files.default_tokenizer(),
    )
    assert token_files.write_token_files(*write_args) == 0
    assert token_files.read_token_checksums(spark, f"{tmp_path}/ids").isEmpty()
    with pytest.raises(FileExistsError):
        token_files.write_token_files(*write_args)
