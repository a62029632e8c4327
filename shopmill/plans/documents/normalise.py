"""Normalise schemaless dump lines into plain JSON documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.json_text import (
    field_names,
    is_json_object,
    string_fields,
    value_counts,
)
from shopmill.functions.rewriting import compact_document, normalise_document
from shopmill.sources.files import read_lines

# Fields where the tracker writes "" instead of an empty array.
ARRAY_FIELDS = ("option", "cart_products")

# Both patterns assume compact JSON, where a quote inside a string is always escaped.
_EMPTY_STRING_VALUE_PATTERN = r'""(?<=[:\[,]"")(?!:)'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from JSONL files, skipping any that are not a single JSON object."""
    return read_lines(spark, path).filter(is_json_object("line_text"))


def with_normalised_document(lines: DataFrame) -> DataFrame:
    """Add each line's normalised `document`; null if the line is not a single JSON object."""
    return lines.withColumn("document", normalise_document("line_text", ARRAY_FIELDS))


def nullify_parsed_line_text(normalised: DataFrame) -> DataFrame:
    """Set `line_text` to null for lines that were parsed into a `document`."""
    return normalised.withColumn(
        "line_text", F.when(F.isnull("document"), F.col("line_text"))
    )


def summarise_documents(normalised: DataFrame) -> DataFrame:
    """Return each document with its id, timestamp and remaining empty array and string counts."""
    id_and_timestamp = F.inline(
        F.array(string_fields("document", ["_id", "time_stamp"]))
    )
    return normalised.filter(F.isnotnull("document")).select(
        "line_id",
        id_and_timestamp.alias("doc_id", "time_text"),
        _count_empty_arrays("document").alias("empty_arrays"),
        _count_empty_strings("document").alias("empty_strings"),
        "document",
    )


def with_document_metrics(documents: DataFrame) -> DataFrame:
    """Add each `document`'s id and the field and value counts used for completeness checks."""
    return documents.select(
        *(name for name in documents.columns if name != "document"),
        string_fields("document", ["_id"])["_id"].alias("doc_id"),
        F.size(field_names("document")).cast("long").alias("field_count"),
        F.inline(F.array(value_counts("document"))),
        "document",
    )


def blanks_to_empty_arrays(lines: DataFrame) -> DataFrame:
    """Replace every `""` value in each document with `[]`, regardless of field name."""
    documents = lines.select(
        "line_id", compact_document("line_text").alias("original")
    ).dropna()
    rewritten = documents.withColumn(
        "document", F.regexp_replace("original", _EMPTY_STRING_VALUE_PATTERN, "[]")
    )
    return rewritten.select(
        "line_id",
        _count_empty_strings("original").alias("replaced"),
        _count_empty_arrays("document").alias("empty_arrays"),
        "document",
    )


def _count_empty_strings(column_name: str) -> Column:
    return F.regexp_count(column_name, F.lit(_EMPTY_STRING_VALUE_PATTERN)).cast("long")


def _count_empty_arrays(column_name: str) -> Column:
    without_strings = F.regexp_replace(column_name, _JSON_STRING_PATTERN, "0")
    return F.regexp_count(without_strings, F.lit(r"\[\]")).cast("long")
