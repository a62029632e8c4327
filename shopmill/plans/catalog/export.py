"""JSONL and CSV export of product records with varying schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopmill.functions.json_text import field_names
from shopmill.functions.rewriting import compact_document, verbatim_fields
from shopmill.functions.text import non_empty
from shopmill.plans.catalog.records import LOAD_ORDER
from shopmill.session import session_settings
from shopmill.sources.files import read_csv, write_csv, write_lines

ID_FIELD = "_id"

# Maximum number of columns that Spark's CSV reader accepts.
MAX_CSV_COLUMNS = 20_480

# Records may have both `name` and `Name`, which must become separate columns.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


@dataclass(frozen=True)
class CatalogExport:
    """Locations of the JSONL and CSV exports, and the CSV header."""

    jsonl_location: str
    csv_location: str
    csv_columns: Sequence[str]

    def read_back(self, spark: SparkSession, fields: Sequence[str]) -> DataFrame:
        """Read `fields` from every record in both exports, converting empty values to null."""
        value_columns = [non_empty(name).alias(name) for name in fields]
        lines = spark.read.text(self.jsonl_location)
        jsonl_rows = lines.withColumn("cells", verbatim_fields("value", fields)).select(
            F.lit("jsonl").alias("file_format"),
            F.array_contains(field_names("value"), ID_FIELD).alias("has_id"),
            *_cells_to_columns(fields),
        )
        # Read columns by position, since names may be ambiguous in a case-insensitive session.
        column_names = [
            name if name in (ID_FIELD, *fields) else f"other_{position}"
            for position, name in enumerate(self.csv_columns)
        ]
        schema = StructType([StructField(name, StringType()) for name in column_names])
        csv_rows = read_csv(
            spark, self.csv_location, schema, check_header=False
        ).select(
            F.lit("csv").alias("file_format"),
            F.isnotnull(ID_FIELD).alias("has_id"),
            *(name for name in fields if name in column_names),
        )
        combined_rows = jsonl_rows.unionByName(csv_rows, allowMissingColumns=True)
        return combined_rows.select("file_format", "has_id", *value_columns)


def export_catalog(products: DataFrame, location: str) -> CatalogExport:
    """Export a stored products table, overwriting `<location>/jsonl` and `<location>/csv`.

    JSONL preserves each record's fields and types but omits `_id`. CSV has a generated `_id` and
    the union of all records' fields as columns; nested values are written as JSON text.
    """
    fields = _collect_field_names(products)
    export = CatalogExport(f"{location}/jsonl", f"{location}/csv", [ID_FIELD, *fields])
    write_lines(
        products.select(compact_document("record", without=[ID_FIELD])),
        export.jsonl_location,
    )
    row_id = F.substring(F.md5(F.concat_ws("/", *LOAD_ORDER)), 1, 24)
    rows = products.select(
        row_id.alias(ID_FIELD), verbatim_fields("record", fields).alias("cells")
    )
    with session_settings(products.sparkSession, _CASE_SENSITIVE_CONF):
        write_csv(
            rows.select(ID_FIELD, *_cells_to_columns(fields)), export.csv_location
        )
    return export


def _cells_to_columns(column_names: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"cells[{position}]").alias(name)
        for position, name in enumerate(column_names)
    ]


def _collect_field_names(products: DataFrame) -> list[str]:
    """Collect distinct top-level field names except `_id`, ordered by maximum position and name."""
    field_positions = products.select(
        F.posexplode(field_names("record")).alias("position", "field")
    )
    max_positions = (
        field_positions.filter(F.col("field") != ID_FIELD)
        .groupBy("field")
        .agg(F.max("position"))
    )
    header = max_positions.orderBy("max(position)", "field").take(MAX_CSV_COLUMNS)
    if len(header) == MAX_CSV_COLUMNS:
        raise ValueError(
            f"The records' fields do not fit a CSV of {MAX_CSV_COLUMNS} columns."
        )
    return [name for name, _ in header]
