"""End-to-end pipeline from the raw dump to daily revenue."""

from pyspark.sql import DataFrame

from shopmill.plans.documents.export import export_documents, read_export
from shopmill.plans.documents.load import with_event_columns
from shopmill.plans.documents.normalise import with_normalised_document
from shopmill.plans.sales.reports import aggregate_daily_sales
from shopmill.plans.warehouse.fact import fact_sales_order
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.sources.files import write_table


def dump_to_daily_sales(
    lines: DataFrame,
    ip_locations: DataFrame,
    rates: DataFrame,
    path: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export the dump, load the exported files, write the fact table and aggregate daily sales.

    The stages write `export`, `shop_events.parquet` and `fact_sales_order` under `path`. Each
    overwrites its output, so an interrupted run is safe to rerun.
    """
    export_documents(with_normalised_document(lines), f"{path}/export")
    typed_events = with_event_columns(read_export(lines.sparkSession, f"{path}/export"))
    events = write_table(
        typed_events.drop("document").sortWithinPartitions("collection"),
        f"{path}/shop_events.parquet",
    )
    fact = fact_sales_order(events, ip_locations, rates, rules)
    return aggregate_daily_sales(write_table(fact, f"{path}/fact_sales_order"))
