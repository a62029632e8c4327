"""Forecast daily paid orders per storefront for the weeks after a cutoff.

Most storefronts have too few orders to model individually, so weekly seasonality and trend are
fitted to shop-wide totals and the forecast is allocated by storefront share. Seasonality, trend
and shares all use the full history, exponentially weighted with an eight-week half-life.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmill.functions.numbers import sum_or_zero
from shopmill.functions.urls import DEFAULT_BRAND
from shopmill.operators.columns import array_constant
from shopmill.plans.behaviour.visits import deduplicate_events
from shopmill.plans.discovery.hosts import filter_storefront_events
from shopmill.plans.predictions import Prediction
from shopmill.plans.warehouse.fact import filter_paid_orders
from shopmill.sources.scratch import materialise

BASELINE_DAYS = 84
HORIZON_DAYS = 14
HALF_LIFE_DAYS = 56


def forecast_orders(
    events: DataFrame,
    first_day: date,
    horizon: int = HORIZON_DAYS,
    brand: str = DEFAULT_BRAND,
) -> Prediction:
    """Forecast `horizon` days starting at `first_day`, using only earlier orders.

    Each row also includes the actual orders and a constant baseline: the mean of the last twelve
    weeks. The metrics are the sums of squared errors of the forecast and the baseline.
    """
    orders = filter_storefront_events(
        filter_paid_orders(events).filter(F.isnotnull("time_stamp")), brand
    )
    day, count = F.col("day"), F.col("count")
    unique_orders = deduplicate_events(
        orders, "storefront", F.datediff("time_stamp", F.lit(first_day)).alias("day")
    )
    daily_counts = materialise(unique_orders.groupBy("storefront", "day").count())

    train_counts = daily_counts.filter(day < 0)
    daily_totals = dict(train_counts.groupBy("day").sum("count").collect())
    day_offsets = np.arange(min(daily_totals, default=0) // 7 * 7, 0)
    history = np.array(
        [daily_totals.get(offset, 0) for offset in day_offsets], dtype=float
    )
    weighted_total = float(history @ 2 ** (day_offsets / HALF_LIFE_DAYS)) or 1.0

    recent_total = sum_or_zero(F.when(day >= -BASELINE_DAYS, count))
    storefronts = train_counts.groupBy("storefront").agg(
        (recent_total / BASELINE_DAYS).alias("baseline_orders"),
        (F.sum(count * F.pow(2.0, day / HALF_LIFE_DAYS)) / weighted_total).alias(
            "share"
        ),
    )
    shop_forecast = F.posexplode(
        array_constant(_forecast_daily_totals(history, horizon), "double")
    )
    storefront_days = storefronts.select("*", shop_forecast.alias("day", "shop_orders"))
    forecasts = storefront_days.join(
        daily_counts, ["storefront", "day"], "left"
    ).select(
        "storefront",
        F.date_add(F.lit(first_day), day).alias("forecast_date"),
        F.zeroifnull(count).alias("actual_orders"),
        "baseline_orders",
        (F.col("share") * F.col("shop_orders")).alias("forecast_orders"),
    )
    errors = forecasts.selectExpr(
        "sum(pow(forecast_orders - actual_orders, 2)) AS squared_error",
        "sum(pow(baseline_orders - actual_orders, 2)) AS baseline_squared_error",
    )
    return Prediction(forecasts, errors.first().asDict())


def _forecast_daily_totals(history: np.ndarray, horizon: int) -> list[float]:
    """Extrapolate a linear weekly trend from full weeks of daily totals and split it by weekday."""
    if not history.any():
        return [0.0] * horizon
    weeks = history.reshape(-1, 7)
    week_offsets = np.arange(-len(weeks), 0)
    weights = 2 ** (7 * week_offsets / HALF_LIFE_DAYS)
    # Fit a constant when the history is too short to distinguish a trend from noise.
    degree = 1 if len(weeks) >= 6 else 0
    trend = np.polyfit(week_offsets, weeks.sum(axis=1), degree, w=np.sqrt(weights))
    day_offsets = np.arange(horizon)
    weekday_totals = weights @ weeks
    weekly_level = np.polyval(trend, day_offsets // 7).clip(min=0.0)
    return (
        weekly_level * weekday_totals[day_offsets % 7] / (weekday_totals.sum() or 1.0)
    ).tolist()
