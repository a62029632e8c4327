"""Prediction jobs that read a directory of raw tables. Each logs its holdout metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopmill.plans.predictions import forecast, gender, propensity, recommendations
from shopmill.plans.warehouse.queries import derive_products
from shopmill.sources.tables import read_table

TRAINING_CUTOFF = datetime(2024, 2, 19)
FIRST_FORECAST_DAY = date(2024, 2, 26)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per account, based on views and cart additions."""
    events = read_table(spark, data_dir, "shop_events")
    return recommendations.recommend_products(events, cutoff).rows


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict from a session's first three events whether it will lead to a paid order."""
    return propensity.predict_purchases(
        read_table(spark, data_dir, "shop_events"), cutoff
    ).rows


def product_gender_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the gender of every product, including unlabelled ones."""
    return gender.impute_gender(derive_products(spark, data_dir)).rows


def daily_order_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each storefront's paid orders per day for two weeks."""
    return forecast.forecast_orders(
        read_table(spark, data_dir, "shop_events"), first_day
    ).rows
