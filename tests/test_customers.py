"""Tests for customer accounts, RFM scoring and segmentation."""

import numpy as np

from shopmill.plans.customers import queries, sql, value
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    fetch_sql_rows,
)


@parametrize_queries(
    (queries.user_email_history, sql.EMAIL_HISTORY),
    (queries.cohort_retention, sql.COHORT_RETENTION),
    (queries.customer_identity_groups, sql.IDENTITY_GROUPS),
    (queries.customer_value, sql.BUYER_SCORES),
)
def test_query_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), data_dir, expected)


def test_five_segments_explain_most_variance(spark, estimate_dir):
    segments_df = queries.customer_segments(spark, estimate_dir)
    assert_rows(
        segments_df.drop("segment"), fetch_sql_rows(estimate_dir, sql.BUYER_SCORES)
    )

    buyers_pdf = segments_df.toArrow().to_pandas()
    features = np.log1p(
        buyers_pdf[list(value.RFM_MEASURES)].clip(lower=0).to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = buyers_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
