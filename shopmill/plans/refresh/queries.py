"""Full refresh job that reads a directory of raw tables and writes to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.refresh.run import refresh_shop
from shopmill.plans.warehouse.publishing import Warehouse
from shopmill.sources.scratch import create_scratch_dir


def refresh_shop_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all pipeline stages and return a summary of each resulting dataset."""
    with Warehouse.in_scratch(spark) as warehouse:
        return refresh_shop(data_dir, create_scratch_dir(spark), warehouse).summary()
