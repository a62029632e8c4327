"""The crawl ledger, which tracks the latest status of each pair so that a crawl can resume."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.operators.keyed import last_per_key
from shopmill.plans.crawl import PAIR_KEYS
from shopmill.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
ERROR = "error"

LEDGER_SCHEMA = (
    "domain string, product_id string, status string, written_at timestamp_ntz"
)


def open_ledger(spark: SparkSession, location: str) -> KeyedTable:
    """Open the ledger table, which has one row per pair and is empty until the first write."""
    return KeyedTable(spark, location, LEDGER_SCHEMA, PAIR_KEYS)


def get_latest_entries(entries: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the latest entry per pair, ordered by `entry_id` as worker clocks are unreliable."""
    return last_per_key(entries, PAIR_KEYS, ["entry_id"], **aggregations)


def filter_successful_pairs(statuses: DataFrame) -> DataFrame:
    """Return the keys of the pairs whose status is `success`."""
    return statuses.filter(F.col("status") == SUCCESS).select(*PAIR_KEYS)


def count_by_status(statuses: DataFrame) -> DataFrame:
    """Count pairs by current status, adding a grand total row with a null status."""
    counts = statuses.groupBy("status").agg(F.count("*").alias("pair_count"))
    return counts.union(counts.agg(F.lit(None), sum_or_zero("pair_count")))


def describe_merge(
    before: DataFrame, updates: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each pair's status after a merge, with its `previous_status` and `merge_action`."""
    previous = before.select(*PAIR_KEYS, F.col("status").alias("previous_status"))
    upserted_keys = updates.select(*PAIR_KEYS, F.lit(True).alias("touched"))
    action = (
        F.when(F.isnull("touched"), "kept")
        .when(F.isnull("previous_status"), "inserted")
        .otherwise("updated")
    )
    joined = after.join(previous, list(PAIR_KEYS), "left").join(
        upserted_keys, list(PAIR_KEYS), "left"
    )
    return joined.select(
        *PAIR_KEYS, "status", "previous_status", action.alias("merge_action")
    )


def reset_ledger(ledger: KeyedTable) -> dict[str, int]:
    """Clear the ledger to start a new crawl cycle, and return its previous status counts."""
    counts = {
        status or "total": count
        for status, count in count_by_status(ledger.read()).collect()
    }
    log.info("Clearing the ledger, which holds %s", counts)
    ledger.clear()
    return counts
