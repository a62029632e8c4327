"""Discovery jobs that read a directory of raw tables and write their lists to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.functions.urls import DEFAULT_BRAND
from shopmill.plans.discovery import hosts, product_ids
from shopmill.sources.files import write_csv
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def discover_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the distinct hosts of product events and return the saved list."""
    path = f"{create_scratch_dir(spark)}/hosts"
    hosts.save_distinct_hosts(read_table(spark, data_dir, "shop_events"), path)
    return hosts.read_hosts(spark, path)


def storefront_hosts(
    spark: SparkSession, data_dir: str, brand: str = DEFAULT_BRAND
) -> DataFrame:
    """Filter the saved host list to the brand's storefronts, sorted and numbered."""
    path = f"{create_scratch_dir(spark)}/storefronts"
    return hosts.save_storefronts(discover_hosts(spark, data_dir), path, brand)


def product_id_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the distinct product ids in numbered shards and return each id's shard."""
    ids = product_ids.get_distinct_product_ids(
        read_table(spark, data_dir, "shop_events")
    )
    return product_ids.save_shards(
        ids, f"{create_scratch_dir(spark)}/product_ids"
    ).assignment


def merge_new_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly discovered hosts into a working copy of `crawl_hosts`."""
    path = f"{create_scratch_dir(spark)}/hosts"
    write_csv(read_table(spark, data_dir, "crawl_hosts"), path)
    return hosts.merge_hosts(
        hosts.get_distinct_hosts(read_table(spark, data_dir, "shop_events")), path
    )
