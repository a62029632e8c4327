"""RFM (recency, frequency, monetary) scoring and segmentation of identified buyers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.dates import date_key_to_date
from shopmill.functions.keys import MISSING_KEY
from shopmill.functions.numbers import sum_or_zero, to_cents
from shopmill.operators.columns import attach_scalar
from shopmill.operators.learning import with_cluster
from shopmill.operators.positions import with_rank_scores
from shopmill.sources.scratch import materialise

RFM_MEASURES = ("recency_days", "order_count", "revenue_usd")


def compute_rfm_measures(fact: DataFrame) -> DataFrame:
    """Compute RFM measures per account. Recency is relative to the latest sale to any account."""
    identified_sales = fact.filter(
        F.isnotnull("date_key") & (F.col("user_key") != MISSING_KEY)
    )
    buyers = materialise(
        identified_sales.groupBy("user_key").agg(
            date_key_to_date(F.max("date_key")).alias("last_sale"),
            F.count_distinct("order_key").alias("order_count"),
            sum_or_zero("line_total_usd").alias("revenue_usd"),
        )
    )
    with_latest_sale = attach_scalar(
        buyers, buyers.agg(F.max("last_sale").alias("latest_sale"))
    )
    recency = F.datediff("latest_sale", "last_sale").cast("long")
    return with_latest_sale.withColumn("recency_days", recency).select(
        "user_key", *RFM_MEASURES
    )


def score_buyers(fact: DataFrame, num_levels: int = 5) -> DataFrame:
    """Score each measure from 1 to `num_levels` by the fraction of buyers ranked strictly worse."""
    return with_rank_scores(
        compute_rfm_measures(fact),
        num_levels,
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("order_count"),
        spending_score=to_cents("revenue_usd"),
    )


def segment_buyers(fact: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers on standardised log RFM measures; segment 0 has the most recent buyers."""
    buyers = compute_rfm_measures(fact)
    log_measures = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_MEASURES]
    stat_exprs = (
        F.array(F.avg(measure), F.stddev_pop(measure)) for measure in log_measures
    )
    buyer_count, *stats = buyers.agg(F.count("*"), *stat_exprs).first()
    features = [
        (measure - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
        for measure, (mean, stddev) in zip(log_measures, stats)
    ]
    # The total variance is 3 per buyer; a good clustering leaves less than a third unexplained.
    return with_cluster(
        buyers, F.array(*features), num_segments, "segment", good_cost=buyer_count
    )
