"""Load saved page records from `(file_name, file_text)` rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.json_text import field_names, json_records, text_fields
from shopmill.operators.columns import with_column_no_pushdown
from shopmill.sources.files import observe_metrics, write_table

log = logging.getLogger(__name__)

RECORD_SUFFIX = ".json"
LOAD_ORDER = ("file_name", "record_index")
MAIN_FIELDS = ("product_id", "name", "price", "status")


@dataclass(frozen=True)
class LoadReport:
    """Summary of loaded records and skipped files. `table` also includes any previous loads."""

    records_loaded: int
    files_skipped: int
    table: DataFrame
    unreadable_files: DataFrame


def read_records(files: DataFrame) -> DataFrame:
    """Return one row per record, with its full JSON text in `record` and `MAIN_FIELDS` as columns.

    A `.json` file must contain an object or an array of objects; all other files are skipped.
    """
    return _explode_records(_parse_files(files))


def with_field_count(records: DataFrame) -> DataFrame:
    """Add `field_count`, the number of top-level fields in each record."""
    return records.withColumn("field_count", F.size(field_names("record")).cast("long"))


def append_records(
    files: DataFrame, location: str, store_unreadable: bool = False
) -> LoadReport:
    """Append every readable record to the table of crawled records, without deduplicating.

    With `store_unreadable`, a placeholder row is written to `location` for each malformed file, so
    those files can be listed without reparsing. The report's `table` excludes these rows.
    """
    parsed_files = _parse_files(files)
    observed_files, metrics = observe_metrics(
        parsed_files,
        records_loaded=F.coalesce(F.sum(F.array_size("records")), F.lit(0)),
        files_skipped=F.count_if(F.isnull("records")),
    )
    table = write_table(
        _explode_records(observed_files, store_unreadable), location, mode="append"
    )
    if store_unreadable:
        unreadable_files = table.filter(F.isnull("record_index")).select("file_name")
        table = table.filter(F.isnotnull("record_index"))
    else:
        unreadable_files = parsed_files.filter(F.isnull("records")).select("file_name")
    report = LoadReport(**metrics.get, table=table, unreadable_files=unreadable_files)
    log.info(
        "Loaded %d records; skipped %d bad files",
        report.records_loaded,
        report.files_skipped,
    )
    return report


def _parse_files(files: DataFrame) -> DataFrame:
    json_files = files.filter(F.col("file_name").endswith(RECORD_SUFFIX))
    return with_column_no_pushdown(
        json_files, "records", json_records("file_text")
    ).drop("file_text")


def _explode_records(
    parsed_files: DataFrame, keep_unreadable: bool = False
) -> DataFrame:
    explode = F.posexplode_outer if keep_unreadable else F.posexplode
    if keep_unreadable:
        # An empty array is valid input, so it must not produce a placeholder row.
        parsed_files = parsed_files.filter("records IS NULL OR array_size(records) > 0")
    records = (
        parsed_files.select("*", explode("records").alias("record_index", "record"))
        .withColumn("record_index", F.col("record_index").cast("long"))
        .drop("records")
    )
    return records.select("*", F.inline(F.array(text_fields("record", MAIN_FIELDS))))
