"""Queries over published monthly climate data."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import climate, destinations
from fairweather.operators.quartiles import compute_box_plot_stats
from fairweather.plans.studies import run_climate_study
from fairweather.session import new_work_dir
from fairweather.sources.datasets import dataset_path, read_dataset


def _read_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "monthly_climate")


def _read_scored_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.with_climate_score(_read_monthly_climate(spark, data_dir))


def climate_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the climate study tables and return each city's three best and three worst months."""
    tables = run_climate_study(
        _read_monthly_climate(spark, data_dir), new_work_dir(spark, "study")
    )
    return tables["recommended_months"]


def climate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's banded score with its four components, category and month labels."""
    return climate.with_score_breakdown(_read_monthly_climate(spark, data_dir)).drop(
        *climate.MEASURES
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in one row. The schema is inferred so that the files' actual columns are listed."""
    return climate.summarize_dataset(
        spark.read.parquet(dataset_path(data_dir, "monthly_climate"))
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each measure and the score."""
    return climate.describe(_read_scored_climate(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in each score category, ranked by descending frequency."""
    return climate.rank_categories(_read_scored_climate(spark, data_dir))


def month_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, temperature and precipitation per calendar month across all cities."""
    return climate.month_climatology(_read_scored_climate(spark, data_dir))


def climate_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows in stored order."""
    return climate.get_preview(_read_monthly_climate(spark, data_dir), n_rows)


def clamp_climate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp precipitation, wind speed, humidity and sunny days to their valid ranges."""
    return climate.clamp_measures(_read_monthly_climate(spark, data_dir)).drop(
        "temperature_avg"
    )


def ideal_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which of the four criteria for ideal travel weather each month meets."""
    return climate.flag_ideal_conditions(_read_monthly_climate(spark, data_dir))


def temperature_against_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate score and precipitation by one-degree temperature bucket."""
    return climate.summarize_scores_by_degree(_read_scored_climate(spark, data_dir))


def city_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics of monthly temperature per city."""
    return compute_box_plot_stats(
        _read_monthly_climate(spark, data_dir), ["city"], "temperature_avg"
    )


def score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean scores into a city-by-month matrix."""
    return destinations.build_score_matrix(_read_scored_climate(spark, data_dir))


def city_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by mean climate score."""
    return destinations.rank_cities_by_score(_read_scored_climate(spark, data_dir))


def city_rain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities from driest to wettest."""
    return destinations.rank_cities_by_precipitation(
        _read_scored_climate(spark, data_dir)
    )


def best_destinations_by_month(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` cities by climate score for each calendar month."""
    return destinations.get_top_cities_by_month(
        _read_scored_climate(spark, data_dir), limit
    )


def criteria_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean score on each of the four criteria, as a percentage."""
    return destinations.compute_criteria_profile(_read_monthly_climate(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year trend in mean score per city and season."""
    return destinations.seasonal_trend(_read_scored_climate(spark, data_dir))


def recommendation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each city's overall score and best and worst months as recommendation text."""
    return destinations.format_recommendations(_read_scored_climate(spark, data_dir))


def backtest_best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's recommended months for every year, using only earlier years to select them."""
    return destinations.backtest_recommendations(_read_scored_climate(spark, data_dir))
