"""Streaming jobs that populate the crawl queue and track crawl progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.plans.crawl import PAIR_KEYS
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.ledger import SUCCESS, get_latest_entries
from shopmill.plans.crawl.records import (
    RECORD_SCHEMA,
    compute_page_outcomes,
    page_records,
)
from shopmill.plans.discovery.product_ids import get_distinct_product_ids
from shopmill.streaming.outputs import StreamingTable, Output

_LEDGER_STATE_SCHEMA = """
    domain string, product_id string, entry_id long, status string, written_at timestamp_ntz,
    entry_count long, failure_count long
"""


def queue_new_products(
    events: DataFrame, frontier: Frontier, output: Output
) -> StreamingTable:
    """Queue each newly seen product for every host, unless it is already in the frontier."""
    product_ids = get_distinct_product_ids(events)
    new_product_ids = product_ids.join(
        frontier.product_ids.distinct(), "product_id", "left_anti"
    )
    return output.append(frontier.pairs_for(new_product_ids))


def maintain_ledger(entries: DataFrame, output: Output) -> StreamingTable:
    """Upsert the latest ledger entry per (host, product) pair, with entry and failure counts."""
    updates = get_latest_entries(
        entries,
        entry_count=F.count("*"),
        failure_count=F.count_if(F.col("status") != SUCCESS),
    )
    return output.upsert(updates, _LEDGER_STATE_SCHEMA, PAIR_KEYS)


def maintain_page_records(responses: DataFrame, output: Output) -> StreamingTable:
    """Upsert one page record per resolved pair. A late-arriving earlier attempt replaces it.

    Records are stamped with the response time rather than processing time to be deterministic.
    """
    return output.upsert(
        compute_page_outcomes(responses),
        RECORD_SCHEMA,
        PAIR_KEYS,
        lambda outcomes: page_records(outcomes, F.col("fetched_at")),
    )
