"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory that
contains the labels and benchmark tables. All stages except the last preserve the input columns.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmill.llm import decontamination, jaccard, mixing, quality, sharding
from shopmill.llm.corpus import document_key, read_corpus
from shopmill.llm.expressions import unique_column_name
from shopmill.sources.scratch import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, short, repetitive or unlike the trusted set."""
    trusted_ids = quality.select_trusted_ids(read_corpus(spark, sf_dir, "labels"))
    return quality.filter_by_quality(docs, quality.fit_log_ratios(docs, trusted_ids))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each group of exact or near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are kept."""
    return decontamination.drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to best match each source's target.

    A null source is treated as a separate source. Documents with no words are excluded.
    """
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).whole_rows()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into shards of equal byte size, adding or replacing `shard` and `slot`.

    Copies created by source mixing are numbered first so that the shuffle spreads them apart.
    """
    key_col = unique_column_name(docs, "key")
    repeat_col = unique_column_name(docs, "repeat")
    numbered_df = docs.withColumn(key_col, document_key()).withColumn(
        repeat_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return sharding.shard_documents(
        numbered_df, order=F.xxhash64(key_col, repeat_col)
    ).drop(key_col, repeat_col)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    workspace = Workspace(spark)
    for _, stage in STAGES:
        docs = workspace.supersede(stage(spark, docs, sf_dir))
    return docs
