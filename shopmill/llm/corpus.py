"""Corpus table schemas, and the text, word and document key expressions shared by all operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.session import session_settings
from shopmill.sources.tables import read_collection

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    # Labels for a subset of the documents; 1 is the positive class.
    "labels": "doc_id long, quality long, toxic long",
    # Evaluation items, which must be excluded from training data.
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return read_collection(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to about `max_bytes`."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words() -> Column:
    """Split the `text` column into words on ASCII whitespace."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a key from the id and text hash, to distinguish documents with null or duplicate ids.

    The key is a struct, so it is never null and its null fields compare equal in joins.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))
