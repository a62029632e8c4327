"""Queries that run the corpus operators with default settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm import (
    decontamination,
    jaccard,
    licences,
    mixing,
    quality,
    repeats,
    secret_scan,
    sharding,
    token_files,
)
from shopmill.llm.corpus import read_corpus, text_or_empty
from shopmill.llm.licence_model import fit_licence_model
from shopmill.sources.scratch import create_scratch_dir


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families and their minimum confidence and similarity."""
    docs = read_corpus(spark, data_dir)
    return licences.find_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.family")), ",").alias(
            "families"
        ),
        F.array_join(F.col("notices.paragraph").cast("array<string>"), ",").alias(
            "paragraphs"
        ),
        F.array_min("notices.confidence").alias("confidence"),
        F.array_min("notices.similarity").alias("similarity"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's position and checksum."""
    output_dir = f"{create_scratch_dir(spark)}/tokens"
    docs = read_corpus(spark, data_dir)
    token_files.write_token_files(docs, output_dir, token_files.default_tokenizer())
    return token_files.read_token_checksums(spark, output_dir)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the pattern matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size(filter_spans(*kinds)))
        .cast("long")
        .alias("n_confirmed"),
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    deduplicated = repeats.remove_repeats(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size."""
    return sharding.shard_documents(read_corpus(spark, data_dir)).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and maximum similarity."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter decision, scored against trusted text."""
    docs = read_corpus(spark, data_dir)
    trusted = quality.select_trusted_ids(read_corpus(spark, data_dir, "labels"))
    return quality.assess_quality(docs, quality.fit_log_ratios(docs, trusted))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a mix with the default weights samples from each document."""
    docs = read_corpus(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).account()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    groups = jaccard.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "group_rows")
