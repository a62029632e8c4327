"""Run a crawl, processing stored responses into page records and ledger statuses."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.dates import utc_literal
from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.urls import record_name
from shopmill.operators.columns import attach_scalar
from shopmill.plans.crawl import PAIR_KEYS, records
from shopmill.plans.crawl.attempts import FAILED_ALL_ATTEMPTS, resolve_attempts
from shopmill.plans.crawl.frontier import Frontier
from shopmill.plans.crawl.ledger import ERROR, FAILED, SUCCESS, open_ledger
from shopmill.sources.keyed_table import KeyedTable
from shopmill.sources.scratch import Workspace, materialise


@dataclass(frozen=True)
class CrawlStore:
    """Crawl state that is persisted between runs."""

    ledger: KeyedTable
    records: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "CrawlStore":
        """Open the store backed by the `ledger` and `records` directories under `location`."""
        ledger = open_ledger(spark, f"{location}/ledger")
        return cls(ledger, records.open_records(spark, f"{location}/records"))


@dataclass(frozen=True)
class CrawlRun:
    """A completed run, with the pre-run ledger snapshot and the outcomes of the pending pairs."""

    extracted_at: datetime
    frontier: Frontier
    statuses: DataFrame
    outcomes: DataFrame

    @property
    def pairs(self) -> DataFrame:
        """One row for each pair processed in this run."""
        return describe_pairs(self.outcomes)

    @property
    def summary(self) -> DataFrame:
        """A single-row progress summary for the whole frontier."""
        return summarise_progress(self.frontier, self.statuses, self.outcomes)


def run_crawl(
    frontier: Frontier,
    responses: DataFrame,
    store: CrawlStore,
    extracted_at: datetime | None = None,
    exact_field_count: bool = False,
) -> CrawlRun:
    """Upsert a record for each pending pair with a terminal response, then update the ledger.

    Attempts are resolved and completed pairs are skipped before any page is parsed. A 404 or a
    page without a payload counts as a success and is not fetched again. A pair whose record cannot
    be built is marked `error` and stays pending. If a run is interrupted between the two writes,
    its pairs remain pending and the next run overwrites their records.
    """
    extracted_at = extracted_at or datetime.now(UTC)
    timestamp_col = utc_literal(extracted_at)
    statuses = store.ledger.read()
    with Workspace(responses.sparkSession) as workspace:
        pending = workspace.store(
            frontier.keep_pending(resolve_attempts(responses), statuses)
        )
        classified = records.compute_resolved_outcomes(pending, responses)
        outcomes = materialise(
            records.with_record_text(
                classified, timestamp_col, frontier.url_format, exact_field_count
            )
        )
    store.records.upsert(records.as_records(outcomes))
    store.ledger.upsert(build_ledger_updates(outcomes, extracted_at))
    return CrawlRun(extracted_at, frontier, statuses, outcomes)


def build_ledger_updates(resolved: DataFrame, written_at: datetime) -> DataFrame:
    """Build the ledger rows to upsert for the resolved pairs."""
    timestamp_col = utc_literal(written_at).alias("written_at")
    return resolved.select(
        *PAIR_KEYS, _ledger_status(resolved).alias("status"), timestamp_col
    )


def describe_pairs(outcomes: DataFrame) -> DataFrame:
    """Return each pair's outcome, ledger status and main record fields."""
    return records.with_payload_fields(outcomes, "name", "sku", "price").select(
        *PAIR_KEYS,
        "outcome",
        _ledger_status(outcomes).alias("ledger_status"),
        F.when(_is_decided(), record_name(*PAIR_KEYS)).alias("record_name"),
        "name",
        "sku",
        "price",
        records.page_title(),
        "page_size",
    )


def summarise_progress(
    frontier: Frontier, statuses: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Summarise progress in one row, from the pre-run statuses and the resolved pending pairs.

    Pairs that were skipped because they had already succeeded count as completed.
    """
    prior_counts = frontier.progress(statuses).agg(
        sum_or_zero("total_pairs").alias("total_pairs"),
        sum_or_zero("done").alias("skipped"),
    )
    run_counts = resolved.agg(
        F.count_if(_is_decided()).alias("decided"),
        F.count_if(~_is_decided()).alias("failed"),
    )
    return attach_scalar(prior_counts, run_counts).selectExpr(
        "total_pairs",
        "skipped",
        "skipped + decided AS completed",
        "failed",
        "total_pairs - skipped - decided - failed AS remaining",
    )


def _is_decided() -> Column:
    return F.col("result") != FAILED_ALL_ATTEMPTS


def _ledger_status(pairs: DataFrame) -> Column:
    """Derive the ledger status. If the `file_text` column exists, success requires a record."""
    has_record = (
        F.isnotnull("file_text") if "file_text" in pairs.columns else F.lit(True)
    )
    return F.when(~_is_decided(), FAILED).when(has_record, SUCCESS).otherwise(ERROR)
