"""Load normalised documents into the typed raw event table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StructType,
    TimestampNTZType,
)

from shopmill.functions.json_text import (
    json_items,
    tag_strings,
    text_fields,
    untag_string,
)
from shopmill.functions.numbers import as_integer
from shopmill.functions.text import full_match
from shopmill.plans.documents.normalise import with_normalised_document
from shopmill.sources.files import observe_metrics, write_table
from shopmill.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

LOADED = "loaded"
QUARANTINED = "quarantined"

_NORMALISED_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?"


@dataclass(frozen=True)
class RawEventTable:
    """The output of a load, partitioned into `outcome=loaded` and `outcome=quarantined`."""

    rows: DataFrame

    @property
    def events(self) -> DataFrame:
        """The typed events, with their `line_id`."""
        return self.rows.filter(F.col("outcome") == LOADED).drop("outcome", "line_text")

    @property
    def quarantine(self) -> DataFrame:
        """The raw lines that were not valid documents."""
        return self.rows.filter(F.col("outcome") == QUARANTINED).select(
            "line_id", "line_text"
        )


def with_event_columns(normalised: DataFrame) -> DataFrame:
    """Parse each normalised `document` and add the typed event columns.

    Schema fields are read as strings and converted individually, so a value of the wrong type
    becomes null instead of causing the whole document to be rejected.
    """
    schema = StructType.fromDDL(RAW_SCHEMAS["shop_events"])
    parsed = normalised.withColumn(
        "_texts", text_fields(tag_strings("document"), schema.names)
    )
    return parsed.select(*normalised.columns, *_convert_fields(F.col("_texts"), schema))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return one row per dump line: a typed event, or the raw `line_text` to quarantine."""
    is_document = F.isnotnull("document")
    routing_columns = {
        "line_text": F.when(~is_document, F.col("line_text")),
        "outcome": F.when(is_document, LOADED).otherwise(QUARANTINED),
    }
    normalised = with_normalised_document(lines.select("line_id", "line_text"))
    return with_event_columns(normalised).withColumns(routing_columns).drop("document")


def load_raw_events(lines: DataFrame, path: str) -> RawEventTable:
    """Overwrite the raw event table and its quarantine partition from a dump, in one pass."""
    # Sorting each file by event type lets checkout queries skip most Parquet pages.
    classified = classify_lines(lines).sortWithinPartitions("outcome", "collection")
    classified, metrics = observe_metrics(
        classified, lines=F.count("*"), loaded=F.count_if(F.col("outcome") == LOADED)
    )
    table = RawEventTable(write_table(classified, path, partition_by=["outcome"]))
    log.info("Loaded %(loaded)d events from %(lines)d lines", metrics.get)
    return table


def _convert_fields(raw_fields: Column, schema: StructType) -> list[Column]:
    return [
        _convert_value(raw_fields[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _convert_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return _convert_array_items(text, data_type.elementType)
    value = F.coalesce(untag_string(text), F.when(full_match(text, "-?[0-9]+"), text))
    if isinstance(data_type, LongType):
        return as_integer(value)
    if isinstance(data_type, TimestampNTZType):
        return F.when(
            full_match(value, _NORMALISED_TIME_PATTERN), value.try_cast(data_type)
        )
    return value


def _convert_array_items(text: Column, schema: StructType) -> Column:
    def parse_item(item: Column) -> Column:
        return F.when(item.startswith("{"), text_fields(item, schema.names))

    def convert_item(raw_fields: Column) -> Column:
        return F.when(
            F.isnotnull(raw_fields), F.struct(*_convert_fields(raw_fields, schema))
        )

    items = F.when(text.startswith("["), json_items(text))
    return F.transform(F.transform(items, parse_item), convert_item)
