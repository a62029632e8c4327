from collections import Counter

import pytest

import corpus_pipeline
from shopmill.llm.corpus import SCHEMAS, read_corpus
from shopmill.sources.scratch import materialise
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_ROWS = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(100, 220)]
DIRTY_ROWS = [
    (300, generate_text(300, 100).replace(" ", " | "), "a"),
    (301, CLEAN_ROWS[0][1], "a"),
    (302, replace_random_words(CLEAN_ROWS[1][1], 0, 1), "a"),
    (303, f"{generate_text(303, 80)} {BENCHMARK_TEXT}", "a"),
    (304, None, "a"),
    CLEAN_ROWS[2],
]


def write_corpus(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    tables = {
        "labels": [(n, 1, 0) for n in range(100, 160)],
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def iter_stage_outputs(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir))
        yield docs


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs = documents(spark, CLEAN_ROWS + DIRTY_ROWS)
    data_dir = write_corpus(spark, tmp_path, docs)
    *filter_outputs, mixed_df, sharded_df = iter_stage_outputs(spark, docs, data_dir)
    for filtered_df, remaining_dirty_ids in zip(
        filter_outputs, [[102, 301, 302, 303], [303], []], strict=True
    ):
        assert filtered_df.columns == docs.columns
        assert_rows(
            filtered_df.select("doc_id"),
            [(n,) for n in [*range(100, 220), *remaining_dirty_ids]],
        )

    word_counts = Counter()
    for row in collect_rows(mixed_df):
        word_counts[row["source"]] += len(split_words(row["text"]))
    assert mixed_df.columns == docs.columns and word_counts == {
        "a": 7_500,
        "b": 3_000,
        "c": 1_500,
    }
    assert_rows(sharded_df.drop("shard", "slot"), collect_rows(mixed_df))
    assert sharded_df.select("shard").distinct().count() == 40
    assert sharded_df.select("doc_id", "shard").distinct().count() > 110
    assert_rows(corpus_pipeline.run(spark, data_dir), collect_rows(sharded_df))


def test_heavily_duplicated_clean_text_passes_quality_filter_and_is_deduplicated(
    spark, sample_dir
):
    docs = read_corpus(spark, sample_dir)
    clean_df = corpus_pipeline.filter_quality(spark, docs, sample_dir).filter(
        "n_chars < 2000"
    )
    unlabelled_df = clean_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id", "left_anti"
    )
    text = unlabelled_df.orderBy("doc_id").first()["text"]
    skewed_df = docs.union(
        documents(spark, [(-1 - n, text) for n in range(docs.count() // 2)])
    )

    filtered_df = materialise(
        corpus_pipeline.filter_quality(spark, skewed_df, sample_dir)
    )
    assert (
        filtered_df.filter(filtered_df.text == text).count()
        == skewed_df.filter(skewed_df.text == text).count()
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, filtered_df, sample_dir
    )
    assert deduplicated_df.filter(deduplicated_df.text == text).count() == 1


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_each_stage_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    data_dir = write_corpus(spark, tmp_path, docs)
    input_rows = collect_rows(docs.drop("shard", "slot"))
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        output_rows = collect_rows(result.drop("shard", "slot"))
        assert result.columns == docs.columns
        assert bool(output_rows) == bool(rows) and all(
            row in input_rows for row in output_rows
        )
