"""Travel advice derived from scored daily readings: city status, alerts and comparisons.

``days`` always has one row per city and day, so the date range bounds each city's row count in a window or join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    lit,
    max_by,
    month,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from fairweather.days import ALL_DAYS, Days
from fairweather.functions.labels import ACCEPTABLE_THRESHOLD, travel_advice
from fairweather.functions.numeric import TOLERANCE
from fairweather.operators import feed
from fairweather.operators.cities import get_city_details, filter_tracked_cities
from fairweather.operators.dedup import keep_first_per_key, keep_last_per_key
from fairweather.operators.ranking import with_rank


def city_status(history: DataFrame) -> DataFrame:
    """Return each city's mean, best and current score and current advice. ``history`` may be a stream.

    The current row is the most recently stored one, which may not have the latest date.
    """
    score = col("score")
    return status_from_totals(
        history.withColumns({"n_days": lit(1), "points": score, "best_score": score})
    )


def aggregate_monthly_totals(history: DataFrame) -> DataFrame:
    """Aggregate rows with an ``archived`` flag by city and month, for the city status and the quality report."""
    last_row_columns = ("origin", "origin_id", "temperature", "score")
    last_row = max_by(struct(*last_row_columns), struct(*feed.get_history_sort_order()))
    return history.groupBy("city", trunc("obs_date", "month").alias("month_start")).agg(
        count("*").alias("n_days"),
        count_if("archived").alias("n_archived"),
        F.sum("score").alias("points"),
        F.max("score").alias("best_score"),
        F.max("obs_date").alias("last_date"),
        *(last_row[name].alias(name) for name in last_row_columns),
    )


def status_from_totals(totals: DataFrame) -> DataFrame:
    """Compute ``city_status`` from the output of ``aggregate_monthly_totals``."""
    current = max_by(
        struct("temperature", "score"), struct(*feed.get_history_sort_order())
    )
    return (
        totals.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum("n_days").alias("n_rows"),
            (F.sum("points") / F.sum("n_days")).alias("avg_score"),
            F.max("best_score").alias("best_score"),
            current["temperature"].alias("current_temperature"),
            current["score"].alias("current_score"),
        )
        .withColumn("recommendation", travel_advice(col("current_score")))
    )


def count_rows_per_store(totals: DataFrame) -> DataFrame:
    """Count each city's archived and live rows from the output of ``aggregate_monthly_totals``."""
    n_archived = F.sum("n_archived")
    return totals.groupBy("city").agg(
        n_archived.alias("n_archived"), (F.sum("n_days") - n_archived).alias("n_live")
    )


def get_latest_conditions(history: DataFrame) -> DataFrame:
    """Return each city's most recently stored conditions with their travel advice."""
    latest = keep_last_per_key(
        history.drop("extracted_at"), ["city"], feed.get_history_sort_order()
    )
    recommendation = travel_advice(col("score")).alias("recommendation")
    return latest.select("city", "obs_date", *feed.MEASURES, "score", recommendation)


def build_conditions_map(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each tracked city's coordinates to its latest conditions."""
    locations = get_city_details(cities).select(
        "city", "country", "latitude", "longitude"
    )
    return locations.join(get_latest_conditions(history), "city")


def alerts(readings: DataFrame, threshold: int = ACCEPTABLE_THRESHOLD) -> DataFrame:
    """Return the valid feed rows that score below ``threshold``. ``readings`` may be a stream."""
    return (
        feed.with_daily_score(
            readings.filter(feed.is_valid() & col("city").isNotNull())
        )
        .filter(col("score") < threshold)
        .withColumn("recommendation", travel_advice(col("score")))
    )


def find_alert_streaks(
    days: DataFrame, threshold: int = ACCEPTABLE_THRESHOLD
) -> DataFrame:
    """Return one row per city and streak of consecutive days that score below ``threshold``."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = unix_date("obs_date") - row_number().over(
        Window.partitionBy("city").orderBy("obs_date")
    )
    return (
        days.filter(col("score") < threshold)
        .withColumn("spell", streak_id)
        .groupBy("city", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("n_days"),
            F.min("score").alias("worst_score"),
            F.sum("precipitation").alias("total_precipitation"),
            F.max("wind_speed").alias("max_wind_kmh"),
        )
        .drop("spell")
    )


def find_best_stays(days: DataFrame, n_days: int = 7) -> DataFrame:
    """Find each city's ``n_days`` consecutive days with the highest mean score; ties go to the earliest start."""
    stay_window = (
        Window.partitionBy("city").orderBy("day_number").rangeBetween(0, n_days - 1)
    )
    stays = days.withColumn("day_number", unix_date("obs_date")).select(
        "city",
        col("obs_date").alias("start_date"),
        date_add("obs_date", n_days - 1).alias("end_date"),
        count("*").over(stay_window).alias("known_days"),
        avg("score").over(stay_window).alias("avg_score"),
        F.min("score").over(stay_window).alias("worst_score"),
        avg("temperature").over(stay_window).alias("avg_temperature"),
        F.sum("precipitation").over(stay_window).alias("total_precipitation"),
    )
    complete_stays = stays.filter(col("known_days") == n_days).drop("known_days")
    return keep_first_per_key(
        complete_stays, ["city"], [-col("avg_score"), "start_date"]
    )


def monthly_summary(days: DataFrame) -> DataFrame:
    """Return the day count, mean score, mean temperature and best score per city and month."""
    return days.groupBy("city", trunc("obs_date", "month").alias("month_start")).agg(
        count("*").alias("n_days"),
        avg("score").alias("avg_score"),
        avg("temperature").alias("avg_temperature"),
        F.max("score").alias("best_score"),
    )


def rank_cities_by_period(
    days: DataFrame,
    cities: DataFrame,
    date_range: Days = ALL_DAYS,
    weather: Column | None = None,
    min_score: int = 0,
    period: str = "month",
) -> DataFrame:
    """Rank ``cities`` per week, month, quarter or year by the mean score of the days that match the filters.

    ``weather`` is an optional predicate on the daily measures.
    """
    filtered = days.filter(
        date_range.contains(col("obs_date")) & (col("score") >= min_score)
    )
    if weather is not None:
        filtered = filtered.filter(weather)
    means = filtered.groupBy(
        trunc("obs_date", period).alias("period_start"), "city"
    ).agg(
        count("*").alias("n_days"),
        avg("score").alias("avg_score"),
        avg("temperature").alias("avg_temperature"),
        avg("precipitation").alias("avg_precipitation"),
        avg("wind_speed").alias("avg_wind_kmh"),
    )
    tracked = filter_tracked_cities(means, cities).select(*means.columns)
    return with_rank(tracked, [desc("avg_score"), "city"], by=["period_start"])


def compare_to_climate_normals(days: DataFrame, climate: DataFrame) -> DataFrame:
    """Compare each day's temperature to the city's mean for that calendar month over all years of ``climate``."""
    normals = (
        climate.dropna(subset=["temperature_avg"])
        .groupBy("city", "obs_month")
        .agg(
            count("*").alias("n_values"),
            avg("temperature_avg").alias("normal_temperature"),
        )
    )
    departure = col("temperature") - col("normal_temperature")
    return (
        days.withColumn("obs_month", month("obs_date"))
        .join(normals, ["city", "obs_month"], "left")
        .select(
            *feed.CITY_DAY_KEY,
            "temperature",
            coalesce("n_values", lit(0)).alias("n_values"),
            "normal_temperature",
            when(F.abs(departure) < TOLERANCE, 0.0)
            .otherwise(departure)
            .alias("departure"),
        )
    )
