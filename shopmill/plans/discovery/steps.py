"""Individual steps of the discovery jobs, run against a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.text import first_non_empty
from shopmill.operators.positions import assign_shards
from shopmill.plans.discovery import hosts, product_ids
from shopmill.sources.files import write_csv
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def product_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id columns of product events. The filter and projection are pushed down."""
    events = hosts.filter_host_events(
        _read_events(spark, data_dir), product_ids.PRODUCT_EVENT_TYPES
    )
    return events.select("_id", "product_id", "viewing_product_id")


def named_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product event's id columns with the resolved product id as `named_product`."""
    resolved_id = first_non_empty("product_id", "viewing_product_id")
    return product_event_ids(spark, data_dir).withColumn("named_product", resolved_id)


def seen_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product ids of product events."""
    return product_ids.get_distinct_product_ids(_read_events(spark, data_dir))


def listed_id_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the distinct ids in `crawl_product_ids` to shards."""
    crawl_ids = read_table(spark, data_dir, "crawl_product_ids").distinct()
    return assign_shards(crawl_ids, ["product_id"], product_ids.SHARD_SIZE)[0]


def saved_shard_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the discovered ids in shards, then read the files back and count the ids per shard."""
    path = f"{create_scratch_dir(spark)}/product_ids"
    product_ids.save_shards(seen_product_ids(spark, data_dir), path)
    shard = F.regexp_extract(F.input_file_name(), r"shard=(\d+)/[^/]+$", 1).cast("long")
    saved_ids = product_ids.read_product_ids(spark, path).withColumn("shard", shard)
    return saved_ids.groupBy("shard").agg(F.count("*").alias("ids"))


def host_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events used for host discovery."""
    return hosts.filter_host_events(_read_events(spark, data_dir)).select(
        "_id", "collection", "current_url"
    )


def event_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and host of each product event that has a host."""
    return hosts.with_host(host_events(spark, data_dir)).drop("collection").dropna()


def seen_storefronts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered hosts that are the brand's storefronts."""
    return hosts.filter_storefronts(
        hosts.get_distinct_hosts(_read_events(spark, data_dir))
    )


def sorted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all discovered hosts in code point order."""
    return hosts.get_distinct_hosts(_read_events(spark, data_dir)).orderBy("domain")


def unlisted_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovered hosts that are not in `crawl_hosts`."""
    return _build_host_comparison(spark, data_dir).filter("is_new").select("domain")


def all_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of the discovered hosts and `crawl_hosts`."""
    return _build_host_comparison(spark, data_dir).select("domain")


def extended_host_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save `crawl_hosts` as CSV, append newly discovered storefronts, and read the list back."""
    path = f"{create_scratch_dir(spark)}/hosts"
    write_csv(read_table(spark, data_dir, "crawl_hosts"), path)
    hosts.merge_hosts(seen_storefronts(spark, data_dir), path)
    return hosts.read_hosts(spark, path)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _build_host_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl_hosts = read_table(spark, data_dir, "crawl_hosts")
    return hosts.compare_hosts(
        crawl_hosts, hosts.get_distinct_hosts(_read_events(spark, data_dir))
    )
