"""Builders for the star schema: its three dimensions, its fact rows and the season report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    date_from_unix_date,
    explode,
    format_string,
    get,
    lit,
    min_by,
    month,
    quarter,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
    year,
)

from fairweather.functions import labels
from fairweather.functions.dates import date_key, month_name, month_start, season
from fairweather.functions.numeric import round_half_even
from fairweather.operators.climate import MEASURES, with_climate_score
from fairweather.operators.dedup import keep_first_per_key, keep_last_per_key
from fairweather.operators.feed import CITY_DAY_KEY, get_history_sort_order
from fairweather.operators.joins import range_join
from fairweather.schemas import KMH_PER_MS

# The stored data type of each measure. Values that overflow it are stored as null.
FACT_MEASURES = {
    "temperature_avg": "decimal(5,2)",
    "precipitation_mm": "decimal(6,2)",
    "wind_speed_kmh": "decimal(5,2)",
    "humidity_percent": "decimal(5,2)",
    "sunny_days": "int",
    "score": "int",
}
_SATURDAY = 5
_DATE_KEY_MULTIPLIER = 10**8


def build_city_dimension(
    cities: DataFrame, by: Sequence[str] = ("city_name", "country")
) -> DataFrame:
    """Deduplicate cities, keeping the row with the lowest ``city_id`` and using that ID as the ``city_key``."""
    return keep_first_per_key(cities, by, ["city_id"]).select(
        col("city_id").alias("city_key"),
        "city_name",
        "country",
        col("latitude").try_cast("decimal(10,8)").alias("latitude"),
        col("longitude").try_cast("decimal(11,8)").alias("longitude"),
        "timezone",
        "climate_zone",
    )


def generate_date_range(df: DataFrame, date_column: str) -> DataFrame:
    """Generate one ``full_date`` row per day from the earliest to the latest value of ``date_column``."""
    date_range = df.agg(
        sequence(unix_date(F.min(date_column)), unix_date(F.max(date_column))).alias(
            "days"
        )
    )
    return date_range.select(explode("days").alias("day")).select(
        date_from_unix_date("day").alias("full_date")
    )


def build_date_dimension(dates_df: DataFrame) -> DataFrame:
    """Build the calendar attributes of each ``full_date``, with a numeric yyyyMMdd key."""
    full_date = col("full_date")
    return dates_df.select(
        date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("obs_year"),
        month(full_date).alias("obs_month"),
        month_name(month(full_date)).alias("month_name"),
        quarter(full_date).alias("quarter"),
        season(month(full_date)).alias("season"),
        (weekday(full_date) >= _SATURDAY).alias("is_weekend"),
        weekday(full_date).alias("day_of_week"),
    )


def build_category_dimension(spark: SparkSession) -> DataFrame:
    """Build the score category dimension. Each category uses the colour and advice of its lowest score."""
    lower_bounds = sorted(labels.CATEGORIES)
    upper_bounds = [next_low - 1 for next_low in lower_bounds[1:]] + [labels.MAX_SCORE]
    index = col("id").cast("int")
    low = get(lit(lower_bounds), index)
    high = get(lit(upper_bounds), index)
    return spark.range(len(lower_bounds), numPartitions=1).select(
        (index + 1).alias("category_key"),
        labels.score_category(low).alias("category_name"),
        low.alias("low_score"),
        high.alias("high_score"),
        format_string("%d-%d", low, high).alias("score_range"),
        format_string(
            f"Météo notée de %d à %d sur {labels.MAX_SCORE}", low, high
        ).alias("description"),
        labels.score_color(low).alias("color_code"),
        labels.travel_advice(low).alias("recommendation"),
    )


def category_usage(
    scored_df: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """Return the category ``dimension`` with ``n_rows``, the count of ``scored_df`` rows in each score range.

    The standard category dimension is used by default. A score outside every range is not counted, and a score in
    overlapping ranges is counted in each.
    """
    dimension = (
        build_category_dimension(scored_df.sparkSession)
        if dimension is None
        else dimension
    )
    score_counts = scored_df.groupBy("score").agg(count("*").alias("n_rows"))
    score_ranges = dimension.select("category_key", "low_score", "high_score")
    joined_df = range_join(
        score_counts, "score", score_ranges, "low_score", "high_score", bin_width=10
    )
    category_counts = joined_df.groupBy("category_key").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return dimension.join(category_counts, "category_key", "left").fillna({"n_rows": 0})


def build_monthly_measures(climate: DataFrame) -> DataFrame:
    """Return the latest published measures and their score for each ``city`` and month.

    ``full_date`` is the first day of the month and ``n_rows`` is the row count before deduplication. Rows without
    a valid month are grouped under a null date.
    """
    full_date = month_start(col("obs_year"), col("obs_month")).alias("full_date")
    monthly_df = climate.select("climate_id", "city", full_date, *MEASURES)
    return with_climate_score(
        keep_last_per_key(
            monthly_df, ["city", "full_date"], ["climate_id"], count_as="n_rows"
        )
    )


def build_daily_measures(history: DataFrame) -> DataFrame:
    """Keep the first history row per ``city`` and ``full_date``, and rename its columns to match the fact table.

    ``n_rows`` is the row count before deduplication.
    """
    return keep_first_per_key(
        history, CITY_DAY_KEY, get_history_sort_order(), count_as="n_rows"
    ).select(
        "city",
        col("obs_date").alias("full_date"),
        col("temperature").alias("temperature_avg"),
        col("precipitation").alias("precipitation_mm"),
        col("wind_speed").alias("wind_speed_kmh"),
        col("humidity").alias("humidity_percent"),
        "score",
        "n_rows",
    )


def build_observation_measures(cleaned_df: DataFrame) -> DataFrame:
    """Map cleaned observations to the fact table's columns, with wind in km/h and the score as a whole number."""
    return cleaned_df.select(
        "city",
        col("obs_date").alias("full_date"),
        col("temperature").alias("temperature_avg"),
        (col("wind_ms") * KMH_PER_MS).alias("wind_speed_kmh"),
        col("humidity").alias("humidity_percent"),
        round_half_even(col("score"), 0).alias("score"),
        lit(1).alias("n_rows"),
    )


def has_date_key(date_col: Column) -> Column:
    """Check that the date is in the years 1 to 9999, the range an eight-digit date key can represent."""
    return year(date_col).between(1, 9999)


def facts(measures: DataFrame, load_number: int) -> DataFrame:
    """Build fact rows from ``measures``, which must include ``city_key``. Missing measure columns become null."""
    date_key_col = date_key(col("full_date"))
    measure_columns = (
        (col(name) if name in measures.columns else lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in FACT_MEASURES.items()
    )
    return measures.select(
        (col("city_key") * _DATE_KEY_MULTIPLIER + date_key_col).alias("fact_id"),
        "city_key",
        date_key_col.alias("date_key"),
        *measure_columns,
        lit(load_number).alias("load_number"),
        current_timestamp().alias("created_at"),
    )


def build_season_report(measures: DataFrame) -> DataFrame:
    """Report scores and the best city per country, year and season, from facts that include city, country and date."""
    is_excellent = when(col("score") >= labels.EXCELLENT_THRESHOLD, 1).otherwise(0)
    return build_season_report_from_totals(
        measures.withColumns(
            {"n_days": lit(1), "points": col("score"), "n_excellent": is_excellent}
        )
    )


def build_season_report_from_totals(totals: DataFrame) -> DataFrame:
    """Build the season report from facts pre-aggregated into ``n_days``, ``points`` and ``n_excellent``."""
    group_columns = ("country", "obs_year", "season")
    city_totals = (
        totals.dropna(subset=["country", "full_date"])
        .withColumns(
            {"obs_year": year("full_date"), "season": season(month("full_date"))}
        )
        .groupBy(*group_columns, "city")
        .agg(
            F.sum("n_days").alias("n_facts"),
            F.sum("points").alias("points"),
            F.sum("n_excellent").alias("n_excellent"),
        )
    )
    return city_totals.groupBy(*group_columns).agg(
        count("*").alias("n_cities"),
        F.sum("n_facts").alias("n_facts"),
        (F.sum("points") / F.sum("n_facts")).alias("avg_score"),
        F.sum("n_excellent").alias("n_excellent"),
        min_by("city", struct(-col("points") / col("n_facts"), "city")).alias(
            "best_city"
        ),
    )
