"""Customer jobs that read a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.customers import accounts, value
from shopmill.plans.warehouse.queries import derive_fact
from shopmill.sources.files import write_table
from shopmill.sources.scratch import create_scratch_dir
from shopmill.sources.tables import read_table


def user_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's email history as an SCD Type 2 table."""
    history = accounts.build_email_history(read_table(spark, data_dir, "shop_events"))
    return write_table(history, f"{create_scratch_dir(spark)}/user_email_history")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly active users, buyers and retention, with cohorts by week of first visit."""
    return accounts.compute_cohort_retention(read_table(spark, data_dir, "shop_events"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared email addresses into customers."""
    return accounts.resolve_identities(read_table(spark, data_dir, "shop_events"))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every known buyer by recency, frequency and monetary value (RFM)."""
    return value.score_buyers(derive_fact(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the known buyers into five segments."""
    return value.segment_buyers(derive_fact(spark, data_dir))
