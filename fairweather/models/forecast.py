"""Forecast each city's daily mean temperature one to two weeks ahead.

At these horizons the current temperature anomaly has decayed, so the city's annual seasonality is the best predictor.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    unix_date,
)

from fairweather.functions.numeric import finite
from fairweather.models.regression import fit_per_group, annual_fourier_features

HORIZONS = range(7, 15)
MIN_TRAINING_DAYS = 60
MAX_STALENESS_DAYS = 6
DAYS_PER_YEAR = 365.25
# Shrinks the seasonal weights of cities with only a partial year of data, with little effect given a full year.
RIDGE_PENALTY = 1.0


def _seasonal_features_for_day(date_col: str) -> dict[str, Column]:
    return annual_fourier_features(unix_date(date_col) / DAYS_PER_YEAR)


def compute_daily_means(daily: DataFrame) -> DataFrame:
    """Return the mean ``temperature`` across stations for each city and day."""
    return (
        daily.select(
            "city", "obs_date", finite(col("temperature_2m_mean")).alias("temperature")
        )
        .dropna()
        .groupBy("city", "obs_date")
        .agg(avg("temperature").alias("temperature"))
    )


def train(daily_means: DataFrame, cutoff: date) -> DataFrame:
    """Fit one model per city on ``daily_means`` through ``cutoff``, excluding cities with too little or stale data."""
    last_observation_aggs = [
        F.max("obs_date").alias("last_date"),
        max_by("temperature", "obs_date").alias("last_temperature"),
    ]
    history = daily_means.filter(col("obs_date") <= lit(cutoff))
    fits = fit_per_group(
        history,
        ["city"],
        col("temperature"),
        _seasonal_features_for_day("obs_date"),
        RIDGE_PENALTY,
        last_observation_aggs,
    )
    is_fresh = datediff(lit(cutoff), "last_date") <= MAX_STALENESS_DAYS
    return fits.filter((col("n_values") >= MIN_TRAINING_DAYS) & is_fresh)


def forecast(
    daily: DataFrame, cutoff: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the ``predicted``, last observed and ``actual`` (if known) temperature for each city and horizon."""
    daily_means = compute_daily_means(daily)
    holdout = daily_means.filter(
        col("obs_date").between(lit(cutoff), date_add(lit(cutoff), max(horizons)))
    )
    actuals = holdout.withColumnsRenamed(
        {"obs_date": "target_date", "temperature": "actual"}
    )
    seasonality = sum(
        col(weight) * feature
        for weight, feature in _seasonal_features_for_day("target_date").items()
    )
    return (
        train(daily_means, cutoff)
        .withColumn("horizon", explode(lit(list(horizons))))
        .withColumn("target_date", date_add(lit(cutoff), col("horizon")))
        .withColumn("predicted", col("intercept") + seasonality)
        .join(actuals, ["city", "target_date"], "left")
        .select(
            "city", "horizon", "target_date", "last_temperature", "actual", "predicted"
        )
    )


def compute_mae_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error per horizon for the model and for a naive last-value baseline."""
    return forecasts.groupBy("horizon").agg(
        count("actual").alias("n_actuals"),
        avg(F.abs(col("predicted") - col("actual"))).alias("model_error"),
        avg(F.abs(col("last_temperature") - col("actual"))).alias("last_value_error"),
    )
