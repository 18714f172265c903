"""Queries over hourly and daily station time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairweather.operators import series
from fairweather.operators.quartiles import estimate_quartiles
from fairweather.sources.datasets import read_dataset


def _read_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = read_dataset(spark, data_dir, "hourly_series")
    return series.with_hourly_features(hourly.filter(col("obs_time").isNotNull()))


def _read_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = read_dataset(spark, data_dir, "daily_series")
    return series.with_daily_features(daily.filter(col("obs_date").isNotNull()))


def hourly_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamped hourly readings with calendar fields, season and standard time formats."""
    return _read_hourly_features(spark, data_dir)


def daily_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated daily reports with sunrise, sunset, day length, temperature amplitude and calendar fields."""
    return _read_daily_features(spark, data_dir).drop(
        *series.DAILY_TEMPERATURE_COLUMNS, "sunrise", "sunset"
    )


def monthly_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly temperatures by city, year and month."""
    return series.monthly_stats(_read_hourly_features(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean temperature by hour of day, with a band of one standard deviation."""
    return series.diurnal_profile(_read_hourly_features(spark, data_dir))


def seasonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature, amplitude and day length per city and season."""
    return series.compute_seasonal_means(_read_daily_features(spark, data_dir))


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of hourly temperature per season, across all stations."""
    return series.seasonal_boxes(_read_hourly_features(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly readings outside the IQR fences for their city and season."""
    return series.find_temperature_outliers(_read_hourly_features(spark, data_dir))


def approx_temperature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly temperature quartiles per city and season in a single pass."""
    estimates = estimate_quartiles(
        _read_hourly_features(spark, data_dir), ["city", "season"], "temperature"
    )
    return estimates.withColumnsRenamed({"lowest": "min_temp", "highest": "max_temp"})


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more hours in each station's temperature readings."""
    return series.find_outages(_read_hourly_features(spark, data_dir))


def first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first seven days of each city's hourly series."""
    return series.filter_first_n_days(_read_hourly_features(spark, data_dir), n_days=7)


def day_length_against_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature amplitude by season and day length in whole hours."""
    return series.amplitude_by_daylight(_read_daily_features(spark, data_dir))
