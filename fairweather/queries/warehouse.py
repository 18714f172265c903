"""Queries that build and use the star schema."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import feed, star
from fairweather.operators.cities import get_city_details
from fairweather.operators.climate import with_climate_score
from fairweather.plans.warehouse import Warehouse, build_monthly_warehouse
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset

_FACT_KEY_COLUMNS = (
    "fact_id",
    "city_key",
    "date_key",
    "city_name",
    "country",
    "full_date",
)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city dimension, with one row per city name and country."""
    return star.build_city_dimension(read_dataset(spark, data_dir, "cities"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the date range of the daily series."""
    return star.build_date_dimension(
        star.generate_date_range(
            read_dataset(spark, data_dir, "daily_series"), "obs_date"
        )
    )


def dim_weather_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score category dimension, with the number of monthly climate rows in each category."""
    return star.category_usage(
        with_climate_score(read_dataset(spark, data_dir, "monthly_climate"))
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly climate warehouse and return its facts with city and date attributes."""
    climate = read_dataset(spark, data_dir, "monthly_climate")
    cities = read_dataset(spark, data_dir, "cities")
    warehouse = build_monthly_warehouse(
        climate, cities, new_work_dir(spark, "warehouse")
    )
    return warehouse.read().select(*_FACT_KEY_COLUMNS, *star.FACT_MEASURES)


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the history and then the valid feed rows into the warehouse, and return the daily facts."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    batches = (
        feed.convert_archive_to_history(read_dataset(spark, data_dir, "feed_history")),
        feed.convert_feed_to_history(read_dataset(spark, data_dir, "daily_feed")),
    )
    for load_number, batch_df in enumerate(batches, start=1):
        warehouse.load(
            star.build_daily_measures(batch_df),
            read_dataset(spark, data_dir, "cities"),
            load_number,
        )
    return (
        warehouse.read()
        .select(*_FACT_KEY_COLUMNS, "load_number", *star.FACT_MEASURES)
        .drop("sunny_days")
    )


def star_season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report climate scores and the top-scoring city by country, year and season."""
    measures = star.build_monthly_measures(
        read_dataset(spark, data_dir, "monthly_climate")
    )
    return star.build_season_report(
        measures.join(get_city_details(read_dataset(spark, data_dir, "cities")), "city")
    )
