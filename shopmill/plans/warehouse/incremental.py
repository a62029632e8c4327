"""Incrementally load the sales fact table by date partition, including late-arriving events."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.plans.warehouse import fact
from shopmill.plans.warehouse.rules import DEFAULT_RULES, Rules
from shopmill.sources.files import write_table
from shopmill.sources.filesystem import (
    exists,
    list_committed_directories,
    list_matching_names,
)
from shopmill.sources.tables import create_empty_table

log = logging.getLogger(__name__)

# Partition value for lines without a date.
_UNKNOWN_DATE_KEY = 0


@dataclass(frozen=True)
class IncrementalFact:
    """A date-partitioned fact table at `<location>/fact`, with its inputs at `<location>/loads`.

    A late-arriving event can change a line's average price, which cannot be recomputed from the
    stored line alone. Each load's aggregated cart lines are therefore kept under the load's name,
    partitioned by day, and the affected partitions are recomputed from all loads.
    """

    spark: SparkSession
    location: str
    rules: Rules = DEFAULT_RULES

    def read(self) -> DataFrame:
        """Read the fact table, or return an empty DataFrame if no sales have been loaded."""
        if not exists(self.spark, self._fact_folder):
            return create_empty_table(self.spark, fact.FACT_SCHEMA)
        df = self.spark.read.schema(fact.FACT_SCHEMA).parquet(self._fact_folder)
        return df.select(*fact.FACT_COLUMNS)

    def merge(
        self,
        load_name: str,
        events: DataFrame,
        ip_locations: DataFrame,
        rates: DataFrame,
    ) -> list[int | None]:
        """Merge one load, rewriting only the affected partitions, and return their date keys.

        Idempotent per load name: rerunning after a failure or a success counts the load only once.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_name, re.ASCII):
            raise ValueError(
                f"A load name must be usable as a folder name: {load_name!r}"
            )
        new_lines = fact.cart_lines(events, self.rules).hint("rebalance", "date_key")
        written_lines = write_table(
            new_lines.withColumn(
                "day", F.coalesce("date_key", F.lit(_UNKNOWN_DATE_KEY))
            ),
            f"{self.location}/loads/{load_name}",
            partition_by=["day"],
        )
        date_keys = [
            key for (key,) in written_lines.select("date_key").distinct().collect()
        ]
        if date_keys:
            partial_sums = self.spark.read.schema(new_lines.schema).parquet(
                *self._day_folders(date_keys)
            )
            lines = partial_sums.groupBy(*fact.LINE_GROUP_KEYS).agg(
                *(F.sum(name).alias(name) for name in fact.LINE_SUM_COLUMNS)
            )
            self._replace_days(fact.sales_lines(lines, ip_locations, rates, self.rules))
        log.info("Load %s touched %d days", load_name, len(date_keys))
        return date_keys

    @property
    def _fact_folder(self) -> str:
        return f"{self.location}/fact"

    def _day_folders(self, date_keys: list[int | None]) -> list[str]:
        """Return these dates' partition paths in all committed loads, without listing others."""
        loads_dir = f"{self.location}/loads"
        pattern = (
            "day={"
            + ",".join(
                str(_UNKNOWN_DATE_KEY if key is None else key) for key in date_keys
            )
            + "}"
        )
        return [
            f"{loads_dir}/{load_name}/{partition}"
            for load_name in list_committed_directories(self.spark, loads_dir)
            for partition in list_matching_names(
                self.spark, f"{loads_dir}/{load_name}", pattern
            )
        ]

    def _replace_days(self, lines: DataFrame) -> None:
        # Rebalancing splits a large date partition across tasks and writes a small one as one file.
        writer = fact.fact_rows(lines).hint("rebalance", "date_key").write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._fact_folder, "overwrite", partitionBy="date_key")
