"""Impute the gender of unlabelled products, which the gender mart excludes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.functions.keys import MISSING_KEY
from shopmill.functions.text import ascii_lower, distinct_words
from shopmill.operators.keyed import first_per_key
from shopmill.operators.learning import with_probability
from shopmill.plans.predictions import Prediction
from shopmill.sources.scratch import materialise

MEN = "men"
WOMEN = "women"

# Labelled products whose key is a multiple of this value are held out for evaluation.
HOLDOUT_MODULUS = 5

_CATEGORICAL_FEATURES = ("category_name", "collection_name", "product_type")


def impute_gender(products: DataFrame) -> Prediction:
    """Predict every product's gender from its name, category, collection and type."""
    valid_products = products.filter(F.col("product_key") != MISSING_KEY)
    unique_products = first_per_key(
        valid_products,
        ["product_key"],
        ["product_name", *_CATEGORICAL_FEATURES, "product_gender"],
    )
    gender = F.when(F.col("product_gender").isin(MEN, WOMEN), F.col("product_gender"))
    split = (
        F.when(gender.isNull(), "unlabelled")
        .when(F.pmod("product_key", F.lit(HOLDOUT_MODULUS)) == 0, "test")
        .otherwise("train")
    )
    columns = {
        "split": split,
        "known_gender": gender,
        "tokens": _build_feature_tokens(),
    }
    features = materialise(
        unique_products.withColumns(columns).select("product_key", *columns)
    )
    train_products = features.filter("split = 'train'").withColumn(
        "label", F.col("known_gender") == MEN
    )
    scored = with_probability(
        features, train_products, "men_probability", buckets=2**15, shrinkage=10.0
    )
    predicted_gender = F.when(F.col("men_probability") >= 0.5, MEN).otherwise(WOMEN)
    predictions = scored.withColumn("predicted_gender", predicted_gender).select(
        "product_key", "split", "known_gender", "predicted_gender", "men_probability"
    )
    metrics = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_products",
        "avg(int(predicted_gender = known_gender)) AS accuracy",
    )
    return Prediction(predictions, metrics.first().asDict())


def _build_feature_tokens() -> Column:
    categorical_tokens = (
        F.concat(F.lit(f"{feature} "), ascii_lower(feature))
        for feature in _CATEGORICAL_FEATURES
    )
    return F.concat(distinct_words("product_name"), F.array(*categorical_tokens))
