"""Crawl jobs that read a directory of raw tables and keep their state in a scratch store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.plans.crawl import attempts, extraction, health, ledger, run
from shopmill.plans.crawl.frontier import Frontier
from shopmill.sources.files import write_table
from shopmill.sources.scratch import materialise, create_scratch_dir
from shopmill.sources.tables import read_for_parsing, read_table


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest entry for each pair from the raw ledger history."""
    return ledger.get_latest_entries(read_table(spark, data_dir, "crawl_ledger"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored responses for jobs that parse their bodies."""
    return read_for_parsing(spark, data_dir, "page_responses")


def create_scratch_store(spark: SparkSession, data_dir: str) -> run.CrawlStore:
    """Create a scratch store and seed its ledger from the raw ledger history."""
    store = run.CrawlStore.at(spark, create_scratch_dir(spark))
    store.ledger.replace(read_statuses(spark, data_dir))
    return store


def crawl_pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs that still have to be fetched, with their URLs."""
    pending = Frontier.from_tables(spark, data_dir).pending(
        read_statuses(spark, data_dir)
    )
    return write_table(pending, f"{create_scratch_dir(spark)}/pending")


def crawl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the responses for pending pairs into saved records and ledger statuses."""
    frontier = Frontier.from_tables(spark, data_dir)
    store = create_scratch_store(spark, data_dir)
    return run.run_crawl(frontier, read_pages(spark, data_dir), store).pairs


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's completed, failed and remaining pairs without reading page bodies."""
    frontier = Frontier.from_tables(spark, data_dir)
    statuses = read_statuses(spark, data_dir)
    resolved = frontier.keep_pending(resolve_attempts(spark, data_dir), statuses)
    return run.summarise_progress(frontier, statuses, resolved)


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pair's fetch attempts to a single result."""
    return attempts.resolve_attempts(read_table(spark, data_dir, "page_responses"))


def extract_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the inline JavaScript blocks of every fetched page."""
    return extraction.extract_page_scripts(read_pages(spark, data_dir))


def extract_product_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's product JSON, trying the payload patterns in priority order."""
    return extraction.extract_pattern_payloads(read_pages(spark, data_dir))


def extract_payload_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product JSON with the fallback for pages where no pattern finds a payload."""
    return extraction.extract_fallback_payloads(read_pages(spark, data_dir))


def project_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the catalog fields from each page's product JSON."""
    return extraction.extract_product_fields(read_pages(spark, data_dir))


def extract_page_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and size of every fetched page."""
    return extraction.extract_page_titles(read_pages(spark, data_dir))


def crawl_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request errors and the number of pages with a product payload per storefront."""
    return health.compute_host_health(read_pages(spark, data_dir))


def ledger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's pairs by current status, with a grand total."""
    return ledger.count_by_status(read_statuses(spark, data_dir))


def upsert_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's statuses into a scratch ledger and report the merge action for each pair."""
    ledger_table = create_scratch_store(spark, data_dir).ledger
    before = ledger_table.read()
    frontier = Frontier.from_tables(spark, data_dir)
    resolved = frontier.keep_pending(resolve_attempts(spark, data_dir), before)
    updates = materialise(run.build_ledger_updates(resolved, datetime.now(UTC)))
    ledger_table.upsert(updates)
    return ledger.describe_merge(before, updates, ledger_table.read())


def reset_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear a scratch ledger and report the cleared and pending pair counts per host."""
    ledger_table = create_scratch_store(spark, data_dir).ledger
    frontier = Frontier.from_tables(spark, data_dir)
    before = ledger_table.read()
    ledger.reset_ledger(ledger_table)
    host_counts = before.groupBy("domain").agg(F.count("*").alias("cleared_pairs"))
    for name, statuses in {
        "pending_before": before,
        "pending_after": ledger_table.read(),
    }.items():
        pending = frontier.progress(statuses).select(
            "domain", F.col("pending").alias(name)
        )
        host_counts = host_counts.join(pending, "domain", "full")
    return host_counts.fillna(0)
