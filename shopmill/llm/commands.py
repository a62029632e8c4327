"""CLI commands for the corpus jobs. Each reads a corpus directory and writes to an output path."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from shopmill.llm import (
    decontamination,
    fixity,
    jaccard,
    licences,
    mixing,
    quality,
    repeats,
    secret_scan,
    sharding,
    token_files,
    warc,
)
from shopmill.llm.corpus import read_corpus
from shopmill.llm.licence_model import fit_licence_model
from shopmill.sources.files import read_csv, write_table

log = logging.getLogger(__name__)

_write_new = partial(write_table, mode="error")

PARAMETER_HELP = {
    "data_dir": "folder of corpus tables, each named <table>.parquet",
    "output": "where the result goes; it must not exist yet",
    "tokenizer": "file of the tokenizers library; by default byte_bpe_50k.json in TOKENIZER_DIR",
    "weights": "CSV with the header source,weight; by default the sources weigh 5, 2, 1 in turn",
    "archive": "folder of .warc.gz files",
    "primary_trees": "what hash-archive wrote for one copy",
    "replica_trees": "what hash-archive wrote for the other copy",
}


def filter_quality(spark: SparkSession, data_dir: str, output: str) -> None:
    """Keep documents that resemble those labelled as high quality."""
    docs = read_corpus(spark, data_dir)
    trusted_ids = quality.select_trusted_ids(read_corpus(spark, data_dir, "labels"))
    _write_new(
        quality.filter_by_quality(docs, quality.fit_log_ratios(docs, trusted_ids)),
        output,
    )


def drop_near_duplicates(spark: SparkSession, data_dir: str, output: str) -> None:
    """Keep one document from each cluster of near-duplicates."""
    _write_new(jaccard.drop_near_duplicates(read_corpus(spark, data_dir)), output)


def remove_repeats(
    spark: SparkSession, data_dir: str, output: str, window: int = repeats.WINDOW_BYTES
) -> None:
    """Remove passages that already appear in an earlier document."""
    _write_new(repeats.remove_repeats(read_corpus(spark, data_dir), window), output)


def decontaminate(spark: SparkSession, data_dir: str, output: str) -> None:
    """Drop documents that contain a benchmark item."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    _write_new(decontamination.drop_leaks(docs, benchmark), output)


def scan_licences(spark: SparkSession, data_dir: str, output: str) -> None:
    """List each document's licence notices."""
    docs = read_corpus(spark, data_dir)
    _write_new(licences.find_licences(docs, fit_licence_model(docs)), output)


def scan_secrets(spark: SparkSession, data_dir: str, output: str) -> None:
    """List the locations of credentials in each document."""
    _write_new(secret_scan.find_secrets(read_corpus(spark, data_dir)), output)


def mix_sources(
    spark: SparkSession, data_dir: str, output: str, weights: str | None = None
) -> None:
    """Sample documents by source weight and write one directory per shuffled shard."""
    docs = read_corpus(spark, data_dir)
    weights_df = weights and read_csv(spark, weights, "source string, weight double")
    sampled_df = mixing.plan_mix(
        docs, weights_df or mixing.cyclic_weights(docs)
    ).documents()
    _write_new(
        sampled_df.sortWithinPartitions("shard", "slot"), output, partition_by=["shard"]
    )


def shard(
    spark: SparkSession, data_dir: str, output: str, shards: int = sharding.SHARDS
) -> None:
    """Shuffle documents into shard directories of nearly equal size in bytes."""
    sharded_df = sharding.shard_documents(read_corpus(spark, data_dir), shards)
    _write_new(
        sharded_df.sortWithinPartitions("shard", "slot"), output, partition_by=["shard"]
    )


def write_tokens(
    spark: SparkSession, data_dir: str, output: str, tokenizer: str | None = None
) -> None:
    """Tokenize documents and write the token files to a new directory."""
    docs = read_corpus(spark, data_dir)
    tokenizer = tokenizer or token_files.default_tokenizer()
    log.info(
        "Wrote %d token ids", token_files.write_token_files(docs, output, tokenizer)
    )


def archive_pages(spark: SparkSession, data_dir: str, archive: str) -> None:
    """Write the pages as WARC files to a new directory."""
    pages = read_corpus(spark, data_dir, "pages")
    log.info("Wrote %d records", warc.write_warc(pages, archive, datetime.now(UTC)))


def hash_archive(spark: SparkSession, archive: str, output: str) -> None:
    """Build and store the Merkle trees for one archive replica."""
    fixity.MerkleTrees.build(spark, archive, output)


def audit_archive(
    spark: SparkSession, primary_trees: str, replica_trees: str, output: str
) -> bool:
    """List the differences between two archive replicas. Fails if there are any."""
    trees = (fixity.MerkleTrees(spark, path) for path in (primary_trees, replica_trees))
    return _write_new(fixity.audit_replicas(*trees), output).isEmpty()


COMMANDS = (
    filter_quality,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    scan_licences,
    scan_secrets,
    mix_sources,
    shard,
    write_tokens,
    archive_pages,
    hash_archive,
    audit_archive,
)
