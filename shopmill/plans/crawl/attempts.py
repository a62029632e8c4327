"""Resolve each pair's fetch attempts to a single result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.plans.crawl import PAIR_KEYS

MAX_ATTEMPTS = 5

HTTP_OK = 200
HTTP_NOT_FOUND = 404

FETCHED = "fetched"
NOT_FOUND = "not_found"
FAILED_ALL_ATTEMPTS = "failed_all_attempts"


def resolve_attempts(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per pair with its `result` and terminal response (the first 200 or 404).

    That response's `response_id`, `attempt`, `http_status` and `extra_columns` are null if all
    attempts failed. Attempts beyond `MAX_ATTEMPTS` are ignored.
    """
    status = F.col("http_status")
    response = F.struct(
        "response_id",
        F.col("attempt").cast("long").alias("attempt"),
        status.cast("long").alias("http_status"),
        *extra_columns,
    )
    sort_key = F.when(
        status.isin(HTTP_OK, HTTP_NOT_FOUND), F.struct("attempt", "response_id")
    )
    resolved = (
        responses.filter(F.col("attempt").between(0, MAX_ATTEMPTS - 1))
        .groupBy(*PAIR_KEYS)
        .agg(F.min_by(response, sort_key).alias("response"))
        .select(*PAIR_KEYS, "response.*")
    )
    result = (
        F.when(status == HTTP_OK, FETCHED)
        .when(status == HTTP_NOT_FOUND, NOT_FOUND)
        .otherwise(FAILED_ALL_ATTEMPTS)
    )
    return resolved.select(
        *PAIR_KEYS, result.alias("result"), *resolved.columns[len(PAIR_KEYS) :]
    )
