"""Forecast hourly clicks per category as the category's mean times the shop-wide daily and weekly seasonality.

Most categories have too few clicks to estimate their own seasonality, so it is pooled across all categories.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    posexplode,
    timestamp_seconds,
    try_divide,
    zeroifnull,
)

from shoptide.functions.times import SECONDS_PER_HOUR
from shoptide.operators.visits import filter_clicks, filter_valid_times
from shoptide.workspace import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def forecast_clicks(
    visits: DataFrame, start_date: str, split_date: str, days: int = 4
) -> DataFrame:
    """Train from ``start_date`` up to ``split_date`` (exclusive), and forecast the next ``days`` days.

    Each row has the ``forecast``, the ``actual_clicks`` (0 if none were logged) and the category's
    ``mean_clicks`` per training hour.
    """
    start_hour = _epoch_hour(start_date)
    split_hour = _epoch_hour(split_date)
    if start_hour >= split_hour:
        raise ValueError(f"no day to learn from between {start_date} and {split_date}")
    hour = col("hour")
    hourly_clicks = materialize(
        filter_valid_times(filter_clicks(visits))
        .withColumn("hour", floor(col("second") / SECONDS_PER_HOUR))
        .filter(hour.between(start_hour, split_hour + days * _HOURS_PER_DAY - 1))
        .groupBy("category_id", "hour")
        .agg(count("*").alias("clicks"))
    )
    train_df = hourly_clicks.filter(hour < split_hour)
    means_df = train_df.groupBy("category_id").agg(
        (F.sum("clicks") / (split_hour - start_hour)).alias("mean_clicks")
    )

    shop_clicks = np.zeros(split_hour - start_hour)
    for training_hour, total in train_df.groupBy("hour").sum("clicks").collect():
        shop_clicks[training_hour - start_hour] = total
    seasonality = lit(
        _forecast_seasonality(shop_clicks.reshape(-1, _HOURS_PER_DAY), days)
    )

    horizon_df = means_df.select(
        "*", posexplode(seasonality).alias("hours_ahead", "factor")
    )
    return (
        horizon_df.withColumn("hour", col("hours_ahead").cast("bigint") + split_hour)
        .join(hourly_clicks.filter(hour >= split_hour), ["category_id", "hour"], "left")
        .select(
            "category_id",
            timestamp_seconds(hour * SECONDS_PER_HOUR).alias("hour_start"),
            zeroifnull("clicks").alias("actual_clicks"),
            (col("mean_clicks") * col("factor")).alias("forecast"),
            "mean_clicks",
        )
    )


def relative_squared_error(forecasts: DataFrame) -> float | None:
    """Return the forecast's squared error divided by that of a baseline that always predicts the training mean."""
    errors = [
        F.sum((col(name) - col("actual_clicks")) ** 2)
        for name in ("forecast", "mean_clicks")
    ]
    return forecasts.agg(try_divide(*errors)).first()[0]


def _forecast_seasonality(clicks_by_day_and_hour: np.ndarray, days: int) -> list[float]:
    """Return the seasonal factor for each forecast hour, relative to mean hourly traffic in the training period."""
    smoothed = clicks_by_day_and_hour + 1
    normalized = smoothed / smoothed.mean()
    day_factors = normalized.mean(axis=1)
    hour_factors = normalized.mean(axis=0)
    # Each weekday has few observations. Add the median day as a pseudo-observation to dampen one-off sales events.
    weekday_factors = [
        np.append(
            day_factors[day % _DAYS_PER_WEEK :: _DAYS_PER_WEEK], np.median(day_factors)
        ).mean()
        for day in range(len(day_factors), len(day_factors) + days)
    ]
    return np.outer(weekday_factors, hour_factors).ravel().tolist()


def _epoch_hour(iso_date: str) -> int:
    return (date.fromisoformat(iso_date) - date(1970, 1, 1)).days * _HOURS_PER_DAY
