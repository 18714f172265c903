"""Queries that fit a model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairweather.models import clusters, curves
from fairweather.plans.predictions import run_forecast, run_zone_prediction
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into six climate types by their annual temperature curve."""
    return clusters.cluster_cities(read_dataset(spark, data_dir, "monthly_climate"))


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's seasonal temperature cycle and its warming or cooling trend."""
    return curves.fit_seasonal_curves(read_dataset(spark, data_dir, "monthly_climate"))


def forecast_temperature(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 17)
) -> DataFrame:
    """Write and return forecasts for 7 to 14 days after ``cutoff``, and report the error per horizon."""
    daily_series = read_dataset(spark, data_dir, "daily_series")
    return run_forecast(
        daily_series, cutoff, new_work_dir(spark, "forecast")
    ).predictions


def predict_climate_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's climate zone and report the accuracy on the holdout set."""
    cities = read_dataset(spark, data_dir, "cities")
    climate = read_dataset(spark, data_dir, "monthly_climate")
    return run_zone_prediction(
        cities, climate, new_work_dir(spark, "zones")
    ).predictions
