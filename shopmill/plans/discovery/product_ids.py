"""Extract product ids from the clickstream and shard them for the fetchers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill import event_types
from shopmill.functions.text import first_non_empty
from shopmill.operators.keyed import deduplicate_rows
from shopmill.operators.positions import assign_shards
from shopmill.plans.discovery.hosts import HOST_EVENT_TYPES, filter_host_events
from shopmill.sources.files import read_key_list, write_csv

log = logging.getLogger(__name__)

# Event types that reference a product, and the number of ids per shard.
PRODUCT_EVENT_TYPES = (
    *HOST_EVENT_TYPES,
    event_types.RECOMMENDATION_NOTICED,
    event_types.RECOMMENDATION_CLICKED,
)
SHARD_SIZE = 3_500


@dataclass(frozen=True)
class ShardReport:
    """Counts of ids and shards written, and the id-to-shard assignment."""

    ids: int
    shards: int
    assignment: DataFrame


def filter_product_events(events: DataFrame) -> DataFrame:
    """Filter to events that reference a product; `product_id` falls back to `viewing_product_id`.

    Ids are kept as untrimmed strings because they are used as is in page URLs.
    """
    resolved_id = first_non_empty("product_id", "viewing_product_id")
    product_events = filter_host_events(events, PRODUCT_EVENT_TYPES).withColumn(
        "product_id", resolved_id
    )
    return product_events.filter(F.isnotnull("product_id"))


def get_distinct_product_ids(events: DataFrame) -> DataFrame:
    """Return the distinct product ids of product events."""
    return deduplicate_rows(filter_product_events(events).select("product_id"))


def read_product_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read saved product ids from a single shard or from the parent directory of all shards."""
    return read_key_list(spark, path, "product_id")


def save_shards(ids: DataFrame, path: str, shard_size: int = SHARD_SIZE) -> ShardReport:
    """Write distinct ids as CSV, partitioned into `<path>/shard=1`, `shard=2` and so on."""
    assignment, id_count = assign_shards(ids, ["product_id"], shard_size)
    write_csv(assignment.drop("shard_count"), path, partition_by=["shard"])
    report = ShardReport(id_count, -(-id_count // shard_size), assignment)
    log.info("Saved %d product ids in %d shards", report.ids, report.shards)
    return report
