"""Token classification and k-means clustering with MLlib."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.operators.columns import array_constant
from shopmill.sources.scratch import materialise, create_scratch_dir

MAX_KMEANS_STARTS = 4


def with_probability(
    df: DataFrame,
    training_df: DataFrame,
    output_col: str,
    buckets: int,
    shrinkage: float,
) -> DataFrame:
    """Train a classifier on `training_df` and add the positive-class probability to `df`.

    The model is a logistic regression that predicts the boolean `label` from `tokens` hashed into
    `buckets` features. `shrinkage` is the L2 penalty weight, expressed as a number of training
    examples. Duplicate examples are merged into weighted rows before fitting.
    """
    grouped_examples = training_df.groupBy(
        "tokens", F.col("label").cast("double").alias("label")
    )
    weighted_df = materialise(grouped_examples.count())
    total, positives = weighted_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not total or positives in (0, total):
        return df.withColumn(
            output_col, F.lit(((positives or 0) + 1) / ((total or 0) + 2))
        )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=buckets, binary=True
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=shrinkage / total,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    # Save and reload the model: a newly fitted one references the SparkSession, which cannot
    # always be serialised to executors.
    model_path = f"{create_scratch_dir(df.sparkSession)}/model"
    estimator.fit(hasher.transform(weighted_df)).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def area_under_roc(df: DataFrame, label_col: str, score_col: str) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    scores_df = df.select(
        F.col(score_col).alias("rawPrediction"), F.col(label_col).cast("double")
    )
    return BinaryClassificationEvaluator(labelCol=label_col, numBins=0).evaluate(
        scores_df
    )


def with_cluster(
    df: DataFrame,
    features: Column,
    num_clusters: int,
    output_col: str,
    good_cost: float = math.inf,
) -> DataFrame:
    """Add a 0-based k-means cluster ID. No cluster is empty, given enough distinct points.

    k-means can converge to a poor local optimum, so it is rerun with a new seed while the sum of
    squared distances to the centroids exceeds `good_cost`, for at most `MAX_KMEANS_STARTS` runs.
    """
    points_df = materialise(df.groupBy(features.alias("point")).count())
    centroids = [centroid for centroid, _ in points_df.take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        centroids = _reseed_empty_clusters(
            points_df, _fit_centroids(points_df, num_clusters, good_cost), num_clusters
        )
    return df.withColumn(
        output_col, _nearest(features, sorted(centroids))["index"].cast("long")
    )


def _fit_centroids(
    points_df: DataFrame, num_clusters: int, good_cost: float
) -> list[list[float]]:
    features_df = points_df.withColumn("features", array_to_vector("point"))
    runs = []
    for seed in range(1, MAX_KMEANS_STARTS + 1):
        model = KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=100, tol=5e-3
        ).fit(features_df)
        runs.append(
            (model.summary.trainingCost, [c.tolist() for c in model.clusterCenters()])
        )
        if model.summary.trainingCost <= good_cost:
            break
    return min(runs)[1]


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed missing or empty clusters with the points farthest from their nearest centroid."""
    while True:
        assignments_df = points_df.select(
            "point", F.inline(F.array(_nearest(F.col("point"), centroids)))
        )
        farthest_df = assignments_df.groupBy("index").agg(
            F.max(F.struct("distance", "point"))
        )
        farthest_by_cluster = dict(farthest_df.collect())
        if len(farthest_by_cluster) == num_clusters:
            return centroids
        centroids = [centroids[index] for index in farthest_by_cluster] + [
            max(farthest_by_cluster.values()).point
        ]


def _nearest(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    def compute_indexed_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("distance"), index.alias("index"))

    return F.array_min(
        F.transform(
            array_constant(centroids, "array<double>"), compute_indexed_distance
        )
    )
