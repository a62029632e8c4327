"""Classify each pair's outcome from its responses and build its page record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import epoch_micros
from shopmill.functions.json_text import field_names, text_fields
from shopmill.functions.markup import title_source
from shopmill.functions.rewriting import compact_document
from shopmill.functions.text import or_empty
from shopmill.functions.urls import PRODUCT_URL_FORMAT, product_url, record_name
from shopmill.plans.crawl import PAIR_KEYS
from shopmill.plans.crawl.attempts import (
    FAILED_ALL_ATTEMPTS,
    FETCHED,
    HTTP_OK,
    resolve_attempts,
)
from shopmill.plans.crawl.extraction import (
    CATALOG_FIELDS,
    build_field_count_columns,
    clean_title,
    with_payload,
)
from shopmill.sources.keyed_table import KeyedTable

# The outcomes of a fetched page. Saved records without a payload use NO_PAYLOAD as their status.
PAYLOAD = "payload"
NO_PAYLOAD = "no_react_data"

RECORD_SCHEMA = """
    domain string, product_id string, response_id long, outcome string,
    extracted_at timestamp_ntz, file_name string, file_text string
"""

_EXTRACTED_COLUMNS = ("payload", "title", "page_size")


def open_records(spark: SparkSession, location: str) -> KeyedTable:
    """Open the page records table, which stores one row per pair to avoid many small files."""
    return KeyedTable(spark, location, RECORD_SCHEMA, PAIR_KEYS)


def compute_page_outcomes(responses: DataFrame) -> DataFrame:
    """Return each pair's terminal response with its `outcome` and `payload`.

    A page without a payload has a raw `title` and a `page_size` instead. Pages are parsed before
    the aggregation, so that the extracted columns are shuffled rather than the HTML.
    """
    resolved = resolve_attempts(
        _with_extracted_columns(responses), "fetched_at", *_EXTRACTED_COLUMNS
    )
    return resolved.withColumn("outcome", _classify_outcome())


def compute_resolved_outcomes(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Like `compute_page_outcomes`, but parse only pages of the materialised `resolved` pairs."""
    was_fetched = F.col("result") == FETCHED
    bodies = responses.filter(F.col("http_status") == HTTP_OK).select(
        "response_id", "html"
    )
    extracted = _with_extracted_columns(
        bodies.join(resolved.filter(was_fetched), "response_id")
    ).drop("html")
    outcomes = resolved.filter(~was_fetched).unionByName(
        extracted, allowMissingColumns=True
    )
    return outcomes.withColumn("outcome", _classify_outcome())


def with_payload_fields(outcomes: DataFrame, *names: str) -> DataFrame:
    """Add the named payload fields as string columns."""
    parsed = outcomes.withColumn("fields", text_fields("payload", names))
    return parsed.select(*outcomes.columns, "fields.*")


def page_title() -> Column:
    """Return the decoded `page_title` for fetched pages without a payload, otherwise null."""
    return F.when(F.col("outcome") == NO_PAYLOAD, clean_title("title")).alias(
        "page_title"
    )


def with_record_text(
    outcomes: DataFrame,
    extracted_at: Column,
    url_format: str = PRODUCT_URL_FORMAT,
    exact_field_count: bool = False,
) -> DataFrame:
    """Add each pair's product or status JSON as `file_text`, or null if all attempts failed."""
    epoch_seconds = (epoch_micros(extracted_at).cast("decimal(20,0)") / 1_000_000).cast(
        "decimal(20,6)"
    )
    status_record = F.struct(
        product_url(*PAIR_KEYS, url_format).alias("url"),
        *PAIR_KEYS,
        F.col("outcome").alias("status"),
        page_title(),
        "page_size",
        epoch_seconds.alias("timestamp"),
    )
    outcome = F.col("outcome")
    record_json = F.when(
        outcome == PAYLOAD, _build_product_record(epoch_seconds, exact_field_count)
    ).when(
        outcome != FAILED_ALL_ATTEMPTS,
        F.to_json(status_record, {"ignoreNullFields": "true"}),
    )
    with_field_names = outcomes.withColumn("names", field_names("payload"))
    return with_field_names.withColumns(
        {"extracted_at": extracted_at, "file_text": record_json}
    ).drop("names")


def as_records(outcomes: DataFrame) -> DataFrame:
    """Project the outcomes with a non-null `file_text` to `RECORD_SCHEMA`."""
    return outcomes.filter(F.isnotnull("file_text")).select(
        *PAIR_KEYS,
        "response_id",
        "outcome",
        "extracted_at",
        record_name(*PAIR_KEYS).alias("file_name"),
        "file_text",
    )


def page_records(
    outcomes: DataFrame,
    extracted_at: Column,
    url_format: str = PRODUCT_URL_FORMAT,
    exact_field_count: bool = False,
) -> DataFrame:
    """Build a record for each pair with a terminal response, timestamped with `extracted_at`."""
    return as_records(
        with_record_text(outcomes, extracted_at, url_format, exact_field_count)
    )


def _with_extracted_columns(responses: DataFrame) -> DataFrame:
    html = F.when(F.col("http_status") == HTTP_OK, or_empty("html"))
    no_payload_html = F.when(F.isnull("payload"), F.col("html"))
    return with_payload(responses.withColumn("html", html)).withColumns(
        {
            "title": title_source(no_payload_html),
            "page_size": F.length(no_payload_html).cast("long"),
        }
    )


def _classify_outcome() -> Column:
    return (
        F.when(F.col("result") != FETCHED, F.col("result"))
        .when(F.isnull("payload"), NO_PAYLOAD)
        .otherwise(PAYLOAD)
    )


def _build_product_record(epoch_seconds: Column, exact_field_count: bool) -> Column:
    """Serialise the payload's catalog fields, preserving JSON types, and append `_metadata`."""
    counts = build_field_count_columns("names", exact_field_count)
    metadata = F.to_json(F.struct(epoch_seconds.alias("extraction_timestamp"), *counts))
    fields_json = compact_document("payload", only=CATALOG_FIELDS)
    json_prefix = F.left(fields_json, F.length(fields_json) - 1)
    separator = F.when(fields_json == "{}", "").otherwise(",")
    return F.concat(json_prefix, separator, F.lit('"_metadata":'), metadata, F.lit("}"))
