"""The crawl frontier: the cross product of the listed hosts and product ids.

Only the fetcher's work list needs the full cross join. Frontier membership and size can be
computed directly from the two input lists.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.urls import PRODUCT_URL_FORMAT, product_url
from shopmill.operators.columns import attach_scalar
from shopmill.operators.joins import cross_join_values, lookup_join
from shopmill.plans.crawl import PAIR_KEYS
from shopmill.plans.crawl.ledger import SUCCESS, filter_successful_pairs
from shopmill.plans.discovery.hosts import read_hosts
from shopmill.plans.discovery.product_ids import read_product_ids
from shopmill.sources.tables import read_table


@dataclass(frozen=True)
class Frontier:
    """A crawl frontier defined by distinct `hosts` and possibly duplicated `product_ids`.

    The `statuses` argument to its methods holds the current ledger row for each pair.
    """

    hosts: DataFrame
    product_ids: DataFrame
    url_format: str = PRODUCT_URL_FORMAT

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Frontier":
        """Build a frontier from the raw host and product id tables."""
        hosts = read_table(spark, data_dir, "crawl_hosts")
        return cls(hosts, read_table(spark, data_dir, "crawl_product_ids"))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, hosts_path: str, ids_path: str
    ) -> "Frontier":
        """Build a frontier from two CSV files with headers, as written by the discovery jobs."""
        return cls(
            read_hosts(spark, hosts_path).distinct(), read_product_ids(spark, ids_path)
        )

    def pairs(self) -> DataFrame:
        """Return every pair with its page `url`."""
        return self.pairs_for(self.product_ids.distinct())

    def pairs_for(self, product_ids: DataFrame) -> DataFrame:
        """Cross join the given distinct product ids with the hosts and add each pair's URL."""
        return cross_join_values(product_ids, self.hosts).select(
            *PAIR_KEYS, self._url()
        )

    def pending(self, statuses: DataFrame) -> DataFrame:
        """Return the pairs that were never attempted or whose `last_status` is not `success`."""
        last_statuses = statuses.select(
            *PAIR_KEYS, F.col("status").alias("last_status")
        )
        pairs = self.pairs().drop("url").join(last_statuses, list(PAIR_KEYS), "left")
        pending_pairs = pairs.filter(~F.col("last_status").eqNullSafe(SUCCESS))
        return pending_pairs.select(*PAIR_KEYS, self._url(), "last_status")

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose pair is in the frontier."""
        df = lookup_join(df, self.hosts, ["domain"], "left_semi")
        return lookup_join(df, self.product_ids.distinct(), ["product_id"], "left_semi")

    def keep_pending(self, df: DataFrame, statuses: DataFrame) -> DataFrame:
        """Filter to rows whose pair is pending."""
        return self.keep_listed(
            df.join(filter_successful_pairs(statuses), list(PAIR_KEYS), "left_anti")
        )

    def progress(self, statuses: DataFrame) -> DataFrame:
        """Return the `total_pairs`, `done` and `pending` counts for each listed host."""
        id_count = self.product_ids.agg(
            F.count_distinct("product_id").alias("total_pairs")
        )
        done_by_host = self.keep_listed(filter_successful_pairs(statuses)).groupBy(
            "domain"
        )
        hosts = self.hosts.join(
            done_by_host.agg(F.count("*").alias("done")), "domain", "left"
        ).fillna(0)
        with_totals = attach_scalar(hosts, id_count)
        return with_totals.withColumn("pending", F.col("total_pairs") - F.col("done"))

    def _url(self) -> Column:
        return product_url(*PAIR_KEYS, self.url_format).alias("url")
