from collections import Counter

import pytest

from shopmill.llm import quality, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_rows

NEUTRAL = [0] * 16


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    metrics = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return doc_id, *metrics, base_failed


def test_edge_case_metrics_match_python_reference(spark):
    repeated_text = generate_text("half", 15)
    rows = make_edge_case_rows() + [
        (10, "a b c a b c"),
        (11, "a a a"),
        (12, "a a a a"),
        (13, "x <y>\n\nx <y>\nx <y>\r\n \n \nx <y>"),
        (14, f"{repeated_text} {generate_text('rest', 30)} {repeated_text}"),
        (15, f"{repeated_text} {generate_text('rest', 29)} {repeated_text}"),
        (16, generate_text("edge", 49)),
        (17, generate_text("edge", 50)),
        (18, "ab c d a bc d"),
    ]
    scored_df = quality.assess_quality(
        with_conflicting_columns(documents(spark, rows)), NEUTRAL
    )
    expected = [compute_expected_metrics(*row[:2]) for row in rows]
    assert_rows(scored_df, [(*row, not row[-1], 0.0) for row in expected])


def test_sample_predictions_match_quality_labels(spark, sample_dir):
    scored_df = queries.quality_verdicts(spark, sample_dir)
    assert not uses_python_udf(scored_df)
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        scored_df.drop("kept", "score"),
        [compute_expected_metrics(*row) for row in rows],
    )
    labels_by_id = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in collect_rows(scored_df)
        if row["doc_id"] in labels_by_id and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels_by_id[row["doc_id"]] for row in eval_rows
    ) >= 0.99 * len(eval_rows)


def test_classifies_holdout_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    log_ratios = quality.fit_log_ratios(
        docs, quality.select_trusted_ids(labels.filter("doc_id % 2 = 0"))
    )
    holdout_df = quality.assess_quality(docs, log_ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        holdout_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[0, False] >= 5 and confusion_matrix[0, True] == 0
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_filter_preserves_input_columns(spark):
    clean_rows = [(n, generate_text(n, 200)) for n in range(40)]
    low_quality_rows = [
        (100 + n, generate_text(-n, 200).replace(" ", " | ")) for n in range(1, 5)
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + low_quality_rows + [(200, None), clean_rows[0]])
    )
    filtered_df = quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, spark.range(20).toDF("doc_id"))
    )
    assert_rows(filtered_df, collect_rows(docs.filter("doc_id < 100")))
    assert filtered_df.columns == docs.columns


@pytest.mark.parametrize("first_trusted", [0, -50])
def test_duplicates_do_not_affect_log_ratios(spark, first_trusted):
    rows = [(n, generate_text(n, 200)) for n in range(40)]
    duplicates = [(-n, rows[0][1]) for n in range(1, 51)]
    trusted_ids = spark.range(first_trusted, 20).toDF("doc_id")
    baseline = quality.fit_log_ratios(documents(spark, rows), trusted_ids, buckets=256)
    assert (
        quality.fit_log_ratios(
            documents(spark, duplicates + rows), trusted_ids, buckets=256
        )
        == baseline
    )


def test_trusted_ids_exclude_toxic_conflicting_and_null_quality_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 1, None),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert_rows(quality.select_trusted_ids(labels_df), [(1,), (5,)])


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60))]])
def test_falls_back_to_base_rules_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    log_ratios = quality.fit_log_ratios(docs, spark.range(0).toDF("doc_id"), buckets=16)
    assert log_ratios == NEUTRAL
    assert quality.filter_by_quality(docs, log_ratios).count() == len(rows)
