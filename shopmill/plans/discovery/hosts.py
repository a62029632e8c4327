"""Extract and maintain the list of hosts that serve product pages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill import event_types
from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.urls import (
    DEFAULT_BRAND,
    is_storefront,
    normalise_host,
    url_host,
)
from shopmill.operators.columns import with_column_no_pushdown
from shopmill.operators.positions import number_rows
from shopmill.sources.files import observe_metrics, read_key_list, write_csv
from shopmill.sources.scratch import materialise

log = logging.getLogger(__name__)

# Event types whose URL identifies a host that sells products.
HOST_EVENT_TYPES = (
    event_types.PRODUCT_VIEW,
    event_types.OPTION_SELECTED,
    event_types.QUALITY_SELECTED,
    event_types.CART_ADD,
    event_types.RECOMMENDATION_SHOWN,
)


@dataclass(frozen=True)
class HostReport:
    """Counts of URLs read and hosts saved by a host discovery run."""

    urls_read: int
    hosts_saved: int


def filter_host_events(
    events: DataFrame, types: Sequence[str] = HOST_EVENT_TYPES
) -> DataFrame:
    """Filter to events whose type exactly matches one of `types`."""
    return events.filter(F.col("collection").isin(*types))


def with_host(events: DataFrame) -> DataFrame:
    """Add the host of each event's URL as `domain`; null if the URL has no host."""
    return with_column_no_pushdown(events, "domain", url_host("current_url"))


def filter_storefront_events(
    events: DataFrame, brand: str = DEFAULT_BRAND
) -> DataFrame:
    """Filter to events on the brand's storefronts and add the normalised host as `storefront`."""
    storefront_events = with_host(events).filter(is_storefront("domain", brand))
    return storefront_events.withColumn("storefront", normalise_host("domain"))


def get_distinct_hosts(events: DataFrame) -> DataFrame:
    """Return the distinct hosts of product events. Deduplication is case-sensitive."""
    return with_host(filter_host_events(events)).select("domain").dropna().distinct()


def read_hosts(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved host list."""
    return read_key_list(spark, path, "domain")


def save_distinct_hosts(events: DataFrame, path: str) -> HostReport:
    """Overwrite the CSV list at `path` with the distinct hosts of product events, in one pass."""
    events_by_host = with_host(filter_host_events(events)).groupBy("domain")
    hosts, metrics = observe_metrics(
        events_by_host.agg(F.count("current_url").alias("urls")),
        urls_read=sum_or_zero("urls"),
        hosts_saved=F.count("domain"),
    )
    write_csv(hosts.select("domain").dropna(), path)
    report = HostReport(**metrics.get)
    log.info("Read %d URLs and saved %d hosts", report.urls_read, report.hosts_saved)
    return report


def filter_storefronts(hosts: DataFrame, brand: str = DEFAULT_BRAND) -> DataFrame:
    """Return the brand's distinct storefront hosts, excluding mirrors, previews and other sites."""
    return hosts.filter(is_storefront("domain", brand)).distinct()


def save_storefronts(
    hosts: DataFrame, path: str, brand: str = DEFAULT_BRAND
) -> DataFrame:
    """Save the brand's storefronts as a sorted CSV list and return them with `list_position`."""
    storefronts, count = number_rows(
        filter_storefronts(hosts, brand), ["domain"], "list_position"
    )
    write_csv(storefronts.select("domain"), path)
    log.info("Saved %d storefronts of %s", count, brand)
    return storefronts


def compare_hosts(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return all hosts in either list, flagged with `is_new` (only in the batch) and `in_batch`."""
    combined = existing.select("domain", F.lit(False).alias("in_batch")).union(
        batch.select("domain", F.lit(True))
    )
    return combined.groupBy("domain").agg(
        F.bool_and("in_batch").alias("is_new"), F.bool_or("in_batch").alias("in_batch")
    )


def merge_hosts(batch: DataFrame, path: str) -> DataFrame:
    """Append a batch's new hosts to the CSV list at `path` and return the comparison."""
    comparison = materialise(compare_hosts(read_hosts(batch.sparkSession, path), batch))
    write_csv(comparison.filter("is_new").select("domain"), path, mode="append")
    return comparison
