"""Streaming jobs that load the raw event table and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.plans.documents.load import classify_lines
from shopmill.plans.warehouse import fact
from shopmill.plans.warehouse.dimensions import get_identified_events
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.sources.keyed_table import TOMBSTONE_COLUMN
from shopmill.streaming.outputs import StreamingTable, Output

# The fact columns plus the extra key columns needed to uniquely identify a sales line.
_LINE_SCHEMA = (
    f"{fact.FACT_SCHEMA}, ip string, order_id string, currency string, rate double"
)


def ingest_events(lines: DataFrame, output: Output) -> StreamingTable:
    """Append dumped lines to the raw event table, quarantining those that are not valid documents.

    The table and its quarantine are partitions of one output, so each batch commits atomically.
    """
    # A batch is often a single file, and parsing a line costs far more than shuffling it.
    repartitioned_df = lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism
    )
    return output.append(classify_lines(repartitioned_df), partition_by=["outcome"])


def maintain_fact(
    events: DataFrame,
    ip_locations: DataFrame,
    exchange_rates: DataFrame,
    output: Output,
    rules: Rules = DEFAULT_RULES,
) -> StreamingTable:
    """Maintain the sales fact table. A resent checkout replaces the line with the same key."""
    lines = output.upsert(
        fact.cart_lines(events, rules),
        _LINE_SCHEMA,
        [*fact.LINE_GROUP_KEYS, "location_key", "rate"],
        lambda batch_df: fact.sales_lines(
            batch_df, ip_locations, exchange_rates, rules
        ),
    )
    return StreamingTable(lines.query, lambda: fact.fact_rows(lines.read()))


def maintain_users(events: DataFrame, output: Output) -> StreamingTable:
    """Maintain the user dimension, permanently deleting users with multiple email addresses.

    State holds only the min and max address per user, regardless of how many addresses they have.
    """
    min_email = F.min("email_address")
    max_email = F.max("email_address")
    events_by_user = get_identified_events(events).groupBy("user_key")
    updates = events_by_user.agg(
        min_email.alias("email_address"),
        (min_email != max_email).alias(TOMBSTONE_COLUMN),
    )
    return output.upsert(updates, "user_key long, email_address string", ["user_key"])
