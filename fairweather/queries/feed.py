"""Queries over the daily feed and its history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, trunc

from fairweather.days import Days
from fairweather.operators import advice, feed, quality
from fairweather.plans.daily import advise, publish_quality_report
from fairweather.plans.history import (
    get_cold_storage_table,
    get_history_table,
    refresh_history_totals,
    import_archive,
    merge_feed,
    archive_old_rows,
)
from fairweather.schemas import DATASET_SCHEMAS, FEED_READING_SCHEMA
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset
from fairweather.sources.files import write_csv
from fairweather.sources.tables import DuplicateKeyError, Table

LATE_SEASON = Days(date(2024, 8, 15), date(2024, 11, 30))


def _city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.city_days(read_dataset(spark, data_dir, "daily_feed"))


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and score the feed, write the result as CSV and return it."""
    return write_csv(
        feed.clean(read_dataset(spark, data_dir, "daily_feed")),
        new_work_dir(spark, "clean"),
    )


def rejected_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that fail validation, listing their missing and out-of-range measures."""
    return feed.get_rejected_rows(read_dataset(spark, data_dir, "daily_feed"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed row counts before and after cleaning, per extraction date and validation rule."""
    return feed.cleaning_audit(read_dataset(spark, data_dir, "daily_feed"))


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing history, merge in the feed's new city-days and return the stored table."""
    history = get_history_table(spark, new_work_dir(spark, "history"))
    import_archive(read_dataset(spark, data_dir, "feed_history"), history)
    merge_feed(read_dataset(spark, data_dir, "daily_feed"), history)
    return history.read()


def archive_old_history(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 6, 15), date(2024, 8, 1)),
) -> DataFrame:
    """For each cutoff, move older rows from a live copy of the history to cold storage; return the union of both."""
    root = new_work_dir(spark, "history")
    live_table = Table(
        spark,
        f"{root}/live",
        DATASET_SCHEMAS["feed_history"],
        key=["history_id"],
        dated_by="obs_date",
    )
    live_table.append(read_dataset(spark, data_dir, "feed_history"))
    cold_table = get_cold_storage_table(live_table, f"{root}/archive")
    for cutoff in cutoffs:
        archive_old_rows(live_table, cold_table, cutoff)
    archived_df = cold_table.read().withColumns(
        {"store": lit("archive"), "archive_month": trunc("obs_date", "month")}
    )
    combined_df = archived_df.unionByName(
        live_table.read().withColumn("store", lit("live")), allowMissingColumns=True
    )
    return combined_df.select(
        "history_id", "store", "archive_month", "archive_cutoff", *feed.READING_COLUMNS
    )


def advise_over_archived_history(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 8, 6), date(2024, 12, 1)),
    run_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Archive, merge the full feed and compute recommendations per cutoff; return them with row counts per store."""
    root = new_work_dir(spark, "advice")
    history = get_history_table(spark, f"{root}/history")
    import_archive(read_dataset(spark, data_dir, "feed_history"), history)
    batch = read_dataset(spark, data_dir, "daily_feed")
    cities = read_dataset(spark, data_dir, "cities")
    for cutoff in cutoffs or [None]:
        status, _ = advise(
            batch,
            history,
            get_cold_storage_table(history, f"{root}/archive"),
            cities,
            root,
            run_date,
            cutoff,
        )
    recommendations = status.select(
        "city", "avg_score", "best_score", "current_score", "recommendation"
    )
    return advice.count_rows_per_store(refresh_history_totals(history)).join(
        recommendations, "city"
    )


def append_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append the full feed to a history table with a unique key, and return any conflicting keys."""
    table = Table(
        spark,
        new_work_dir(spark, "readings"),
        FEED_READING_SCHEMA,
        feed.CITY_DAY_KEY,
        dated_by="obs_date",
    )
    table.append(read_dataset(spark, data_dir, "feed_history"))
    batch = read_dataset(spark, data_dir, "daily_feed")
    try:
        table.append_unique(batch)
    except DuplicateKeyError as error:
        return error.clashes
    return quality.find_key_conflicts(batch.limit(0), table.read(), table.key)


def current_conditions_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked city's coordinates and most recently stored conditions."""
    history = feed.convert_archive_to_history(
        read_dataset(spark, data_dir, "feed_history")
    )
    return advice.build_conditions_map(history, read_dataset(spark, data_dir, "cities"))


def quality_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 3)
) -> DataFrame:
    """Write the data quality report for the merged history and return it with its issues joined into one string."""
    archive = read_dataset(spark, data_dir, "feed_history")
    batch = read_dataset(spark, data_dir, "daily_feed")
    report = quality.build_overall_report(
        feed.build_merged_history(archive, batch), run_date
    )
    report = publish_quality_report(report, new_work_dir(spark, "reports"), run_date)
    return report.withColumn("issues", array_join("issues", "; "))


def city_quality_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2025, 1, 1)
) -> DataFrame:
    """Report the completeness and freshness of the validated feed for each tracked city."""
    return quality.build_city_report(
        _city_days(spark, data_dir), read_dataset(spark, data_dir, "cities"), run_date
    )


def period_comparison(
    spark: SparkSession,
    data_dir: str,
    during: Days = LATE_SEASON,
    wind_below: float = 20,
    min_score: int = 65,
) -> DataFrame:
    """Rank the tracked cities by mean score per month, using only days that meet the wind and score thresholds."""
    city_days = _city_days(spark, data_dir)
    cities = read_dataset(spark, data_dir, "cities")
    return advice.rank_cities_by_period(
        city_days, cities, during, col("wind_speed") < wind_below, min_score
    )


def weather_alert_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per city and streak of consecutive low-scoring days."""
    return advice.find_alert_streaks(_city_days(spark, data_dir))


def best_travel_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day window with the highest mean score for each city."""
    return advice.find_best_stays(_city_days(spark, data_dir), n_days=7)


def current_against_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily temperature with its multi-year normal for that calendar month."""
    climate = read_dataset(spark, data_dir, "monthly_climate")
    return advice.compare_to_climate_normals(_city_days(spark, data_dir), climate)
