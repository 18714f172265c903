"""Hourly and daily station series: calendar features and temperature statistics.

Statistics are computed per city, across all of its stations. They are plain aggregates, so Spark partially
aggregates them in each task before the shuffle and a city with many rows does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    make_dt_interval,
    stddev_samp,
    weekday,
    year,
)

from fairweather.functions import dates
from fairweather.functions.numeric import nan_to_null
from fairweather.operators import quartiles
from fairweather.operators.joins import lookup

DAILY_TEMPERATURE_COLUMNS = (
    "temperature_2m_min",
    "temperature_2m_max",
    "temperature_2m_mean",
)
SEASONAL_MEAN_ALIASES = {
    "temperature_2m_mean": "mean_temp",
    "amplitude": "mean_amplitude",
    "day_length": "mean_day_length",
}
_SECONDS_PER_HOUR = 3_600


def _build_calendar_columns(time_col: Column) -> dict[str, Column]:
    month = F.month(time_col)
    return {
        "obs_year": year(time_col),
        "obs_month": month,
        "month_name": dates.month_name(month, dates.MONTHS_SHORT),
        "day_of_week": weekday(time_col),
        "day_name": dates.day_name(time_col),
    }


def with_hourly_features(hourly_df: DataFrame) -> DataFrame:
    """Add calendar, season and time format columns, rename the measure to ``temperature`` and convert NaN to null.

    The result is the expected input of the functions below that take ``readings``.
    """
    obs_time = col("obs_time")
    readings = hourly_df.withColumnRenamed("temperature_2m", "temperature")
    if "temperature" in readings.columns:
        readings = readings.withColumn("temperature", nan_to_null("temperature"))
    return readings.withColumns(
        {
            **_build_calendar_columns(obs_time),
            "hour_of_day": F.hour(obs_time),
            "season": dates.season(F.month(obs_time)),
            "stamp": dates.compact_stamp(obs_time),
            "epoch_seconds": dates.to_epoch(obs_time),
        }
    )


def with_daily_features(daily_df: DataFrame) -> DataFrame:
    """Add calendar and season columns, plus sunrise, sunset, day length and amplitude if their inputs exist.

    The result is the expected input of the functions below that take ``daily_df``.
    """
    input_columns = set(daily_df.columns)
    features = {
        name: nan_to_null(name)
        for name in DAILY_TEMPERATURE_COLUMNS
        if name in input_columns
    }
    if {"sunrise", "sunset"} <= input_columns:
        features["sunrise_time"] = dates.from_epoch(col("sunrise"))
        features["sunset_time"] = dates.from_epoch(col("sunset"))
        features["day_length"] = dates.day_length(col("sunrise"), col("sunset"))
    if {"temperature_2m_min", "temperature_2m_max"} <= input_columns:
        features["amplitude"] = nan_to_null(
            col("temperature_2m_max") - col("temperature_2m_min")
        )
    obs_date = col("obs_date")
    return daily_df.withColumns(
        {
            **features,
            **_build_calendar_columns(obs_date),
            "season": dates.season(F.month(obs_date)),
        }
    )


def _filter_non_null_city_and_time(readings: DataFrame) -> DataFrame:
    return readings.filter(col("city").isNotNull() & col("obs_time").isNotNull())


def _build_temperature_aggregates() -> list[Column]:
    return [
        avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        stddev_samp("temperature").alias("std_temp"),
    ]


def summarize_by_city(readings: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return row counts, the hourly time range and any temperature statistics for each city in either series."""
    hourly_rows = readings.withColumn("is_hourly", lit(True))
    # Daily rows get a null time and temperature in the union, so they only contribute to daily_count.
    daily_rows = daily_df.select("city", lit(False).alias("is_hourly"))
    return (
        hourly_rows.unionByName(daily_rows, allowMissingColumns=True)
        .filter(col("city").isNotNull())
        .groupBy("city")
        .agg(
            count_if("is_hourly").alias("hourly_count"),
            F.min("obs_time").alias("first_time"),
            F.max("obs_time").alias("last_time"),
            *(
                _build_temperature_aggregates()
                if "temperature" in readings.columns
                else []
            ),
            count_if(~col("is_hourly")).alias("daily_count"),
        )
    )


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Compute temperature statistics per city, year and month."""
    return (
        _filter_non_null_city_and_time(readings)
        .groupBy("city", "obs_year", "obs_month", "month_name")
        .agg(count("temperature").alias("n_values"), *_build_temperature_aggregates())
    )


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per city and hour of day, with a band of one standard deviation."""
    mean = avg("temperature")
    stddev = stddev_samp("temperature")
    return (
        _filter_non_null_city_and_time(readings)
        .groupBy("city", "hour_of_day")
        .agg(
            count("temperature").alias("n_values"),
            mean.alias("mean_temp"),
            stddev.alias("std_temp"),
            (mean - stddev).alias("band_low"),
            (mean + stddev).alias("band_high"),
        )
    )


def filter_first_n_days(readings: DataFrame, n_days: int = 7) -> DataFrame:
    """Return the readings up to and including ``n_days`` after their city's earliest reading (``start_time``)."""
    valid_df = _filter_non_null_city_and_time(readings).select(
        "city", "station_id", "obs_time", "temperature"
    )
    start_time = F.min("obs_time")
    time_ranges = valid_df.groupBy("city").agg(
        start_time.alias("start_time"),
        (start_time + make_dt_interval(lit(n_days))).alias("end_time"),
    )
    return (
        lookup(valid_df, time_ranges, ["city"])
        .filter(col("obs_time") <= col("end_time"))
        .select("city", "station_id", "start_time", "obs_time", "temperature")
    )


def seasonal_boxes(readings: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of temperature per season, across all stations."""
    box_plot_stats = quartiles.compute_box_plot_stats(
        readings, ["season"], "temperature"
    )
    season_order = dates.season_order(col("season")).alias("season_order")
    return box_plot_stats.select(
        "season", season_order, *box_plot_stats.drop("season").columns
    )


def find_temperature_outliers(readings: DataFrame) -> DataFrame:
    """Return the readings outside the box plot fences for their city and season."""
    valid_df = _filter_non_null_city_and_time(readings).select(
        "station_id", "city", "obs_time", "season", "temperature"
    )
    return quartiles.find_outliers(valid_df, ["city", "season"], "temperature")


def select_station_readings(readings: DataFrame) -> DataFrame:
    """Select station, time and temperature, dropping rows with nulls. ``readings`` may be a streaming DataFrame."""
    return readings.select("station_id", "obs_time", "temperature").dropna()


def daily_temperatures(readings: DataFrame) -> DataFrame:
    """Aggregate ``select_station_readings`` output to each station's daily minimum, maximum, mean and amplitude."""
    return readings.groupBy(
        "station_id", col("obs_time").cast("date").alias("obs_date")
    ).agg(
        count("*").alias("n_readings"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        avg("temperature").alias("mean_temp"),
        (F.max("temperature") - F.min("temperature")).alias("amplitude"),
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each gap of consecutive hours without a temperature between a station's first and last readings.

    Readings are first deduplicated by hour, so a station's window partition has at most one row per hour.
    """
    hour = floor(dates.to_epoch(col("obs_time")) / _SECONDS_PER_HOUR).alias("hour")
    previous_hour = lag("hour").over(Window.partitionBy("station_id").orderBy("hour"))
    return (
        select_station_readings(readings)
        .select("station_id", hour)
        .distinct()
        .withColumn("n_hours", col("hour") - previous_hour - 1)
        .filter(col("n_hours") > 0)
        .select(
            "station_id",
            dates.from_epoch((col("hour") - col("n_hours")) * _SECONDS_PER_HOUR).alias(
                "first_missing"
            ),
            dates.from_epoch((col("hour") - 1) * _SECONDS_PER_HOUR).alias(
                "last_missing"
            ),
            "n_hours",
        )
    )


def compute_seasonal_means(daily_df: DataFrame) -> DataFrame:
    """Average temperature, amplitude and day length per city and season, skipping missing columns."""
    mean_aggs = (
        avg(name).alias(alias)
        for name, alias in SEASONAL_MEAN_ALIASES.items()
        if name in daily_df.columns
    )
    return (
        daily_df.filter(col("city").isNotNull() & col("obs_date").isNotNull())
        .groupBy("city", "season")
        .agg(count("*").alias("n_rows"), *mean_aggs)
    )


def amplitude_by_daylight(daily_df: DataFrame) -> DataFrame:
    """Compute amplitude statistics per season and day length, rounded down to whole hours."""
    return (
        daily_df.dropna(subset=["obs_date", "day_length", "amplitude"])
        .groupBy("season", floor("day_length").cast("int").alias("daylight_hours"))
        .agg(
            count("*").alias("n_rows"),
            avg("amplitude").alias("mean_amplitude"),
            F.min("amplitude").alias("min_amplitude"),
            F.max("amplitude").alias("max_amplitude"),
        )
    )
