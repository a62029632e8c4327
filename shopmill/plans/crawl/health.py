"""Crawl health metrics for each storefront host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.plans.crawl.attempts import FAILED_ALL_ATTEMPTS, FETCHED, NOT_FOUND
from shopmill.plans.crawl.records import compute_page_outcomes

HTTP_REFUSED = 403
HTTP_THROTTLED = (429, 503)


def compute_host_health(responses: DataFrame) -> DataFrame:
    """Aggregate response error counts, pair outcome counts and mean attempts per host."""
    status = F.col("http_status")
    result = F.col("result")
    response_stats = responses.groupBy("domain").agg(
        F.count("*").alias("response_count"),
        F.count_if(status == HTTP_REFUSED).alias("refused"),
        F.count_if(status.isin(*HTTP_THROTTLED)).alias("throttled"),
        F.count_if(status.isNull()).alias("network_errors"),
    )
    pair_counts = {
        "pair_count": F.count("*"),
        "fetched": F.count_if(result == FETCHED),
        "not_found": F.count_if(result == NOT_FOUND),
        "failed": F.count_if(result == FAILED_ALL_ATTEMPTS),
        "with_payload": F.count("payload"),
    }
    outcome_stats = (
        compute_page_outcomes(responses)
        .groupBy("domain")
        .agg(
            *(count.alias(name) for name, count in pair_counts.items()),
            F.avg(F.col("attempt") + 1).alias("mean_attempts"),
        )
    )
    return response_stats.join(outcome_stats, "domain", "left").fillna(
        0, list(pair_counts)
    )
