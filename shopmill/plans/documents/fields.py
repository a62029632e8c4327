"""Profile the fields of the dumped documents to inform the raw table's schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmill.functions.json_text import field_names, is_json_object
from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.rewriting import TYPE_COUNTS_SCHEMA, count_value_types
from shopmill.sources.files import write_lines
from shopmill.sources.scratch import materialise

log = logging.getLogger(__name__)

# These carry no type information, so they are ignored when detecting mixed types.
_NEUTRAL_TYPES = ("null", "empty_string")


@dataclass(frozen=True)
class FieldsReport:
    """The top-level fields found and the number of invalid lines skipped."""

    lines_skipped: int
    fields: DataFrame


def count_field_usage(lines: DataFrame) -> DataFrame:
    """Count `lines` per top-level `field`; lines that are not JSON objects count under null."""
    names = F.when(is_json_object("line_text"), field_names("line_text"))
    field = F.explode(F.coalesce(names, F.array(F.lit(None).cast("string"))))
    return (
        lines.select(field.alias("field"))
        .groupBy("field")
        .agg(F.count("*").alias("lines"))
    )


def save_field_list(lines: DataFrame, path: str) -> FieldsReport:
    """Write the sorted top-level field names as a JSON array, one element per line."""
    field_counts = materialise(count_field_usage(lines))
    fields = field_counts.select("field").dropna()
    skipped_count, last_field = field_counts.agg(
        sum_or_zero(F.when(F.isnull("field"), F.col("lines"))), F.max("field")
    ).first()
    quoted_field = F.regexp_extract(F.to_json(F.array("field")), r"(?s)\[(.*)\]", 1)
    item = F.concat(
        quoted_field, F.when(F.col("field") == last_field, "").otherwise(",")
    )
    brackets = lines.sparkSession.sql("VALUES (0, '', '['), (2, '', ']')")
    parts = fields.select(F.lit(1).alias("part"), "field", item.alias("text")).union(
        brackets
    )
    output_lines = parts.orderBy("part", "field").select("text").coalesce(1)
    write_lines(output_lines, path, records_per_file=0)
    log.info("Skipped %d lines that are no documents", skipped_count)
    return FieldsReport(skipped_count, fields)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count values per nested path and JSON type; `mixed` flags paths that would break a load."""
    partial_counts = lines.select("line_id", "line_text").mapInArrow(
        count_value_types, TYPE_COUNTS_SCHEMA
    )
    type_counts = partial_counts.groupBy("field_path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("documents").alias("documents"),
        F.min("first_line_id").alias("first_line_id"),
    )
    num_concrete_types = F.count_if(~F.col("json_type").isin(*_NEUTRAL_TYPES))
    return type_counts.withColumn(
        "mixed", num_concrete_types.over(Window.partitionBy("field_path")) > 1
    )
