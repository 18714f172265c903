"""Validate and score the daily feed, and convert it to history rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from fairweather.functions.bands import DAILY_SCALE, banded_score
from fairweather.functions.numeric import Bounds, nan_to_null
from fairweather.operators.dedup import keep_first_per_key

# Physically possible range of each measure, in °C, %, mm per day and km/h.
VALID_RANGES = {
    "temperature": Bounds(-50, 60),
    "humidity": Bounds(0, 100),
    "precipitation": Bounds(low=0),
    "wind_speed": Bounds(0, 200),
}
MEASURES = tuple(VALID_RANGES)
CITY_DAY_KEY = ("city", "obs_date")
READING_COLUMNS = (*CITY_DAY_KEY, *MEASURES, "extracted_at")


def is_valid() -> Column:
    """Return a condition that is true when all measures are present and within their valid ranges."""
    return reduce(
        and_, (bounds.contains(col(name)) for name, bounds in VALID_RANGES.items())
    )


def with_daily_score(readings: DataFrame) -> DataFrame:
    """Add the banded daily ``score``."""
    return readings.withColumn("score", banded_score(DAILY_SCALE))


def clean(feed: DataFrame) -> DataFrame:
    """Validate, deduplicate and score the feed. Of rows that differ only in ``feed_id``, keep the lowest ID."""
    deduplicated = (
        feed.filter(is_valid())
        .groupBy(*READING_COLUMNS)
        .agg(F.min("feed_id").alias("feed_id"))
    )
    return with_daily_score(deduplicated.select("feed_id", *READING_COLUMNS))


def filter_valid_readings(feed: DataFrame) -> DataFrame:
    """Return the valid rows that have a city and a date. ``feed`` may be a streaming DataFrame."""
    has_key = col("city").isNotNull() & col("obs_date").isNotNull()
    return feed.filter(is_valid() & has_key).select("feed_id", *CITY_DAY_KEY, *MEASURES)


def city_days(feed: DataFrame) -> DataFrame:
    """Return the first valid reading per city and day, with its score."""
    return with_daily_score(
        keep_first_per_key(filter_valid_readings(feed), CITY_DAY_KEY, ["feed_id"])
    )


def _concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the distinct rows that fail validation, listing their missing and out-of-range measures."""
    values = {name: nan_to_null(name) for name in MEASURES}
    missing = {name: value.isNull() for name, value in values.items()}
    out_of_range = {
        name: ~VALID_RANGES[name].contains(value) for name, value in values.items()
    }
    return (
        feed.filter(~is_valid().eqNullSafe(True))
        .select(
            "feed_id",
            *CITY_DAY_KEY,
            "extracted_at",
            _concat_matching_names(missing).alias("missing_measures"),
            _concat_matching_names(out_of_range).alias("out_of_range"),
        )
        .distinct()
    )


def cleaning_audit(feed: DataFrame) -> DataFrame:
    """Count rows before and after each cleaning step, and validation failures per measure, by extraction date."""

    def count_failures(name: str) -> Column:
        return count_if(~VALID_RANGES[name].contains(col(name)).eqNullSafe(True))

    return (
        feed.withColumns({name: nan_to_null(name) for name in MEASURES})
        .groupBy(*READING_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(col("extracted_at").cast("date").alias("run_date"))
        .agg(
            F.sum("copies").alias("rows_in"),
            count("*").alias("rows_distinct"),
            count_if(is_valid()).alias("rows_out"),
            count_failures("temperature").alias("bad_temperature"),
            count_failures("humidity").alias("bad_humidity"),
            count_failures("precipitation").alias("bad_precipitation"),
            count_failures("wind_speed").alias("bad_wind"),
        )
    )


def _to_history_rows(readings: DataFrame, origin: str) -> DataFrame:
    origin_id = col(f"{origin}_id").alias("origin_id")
    return with_daily_score(
        readings.select(lit(origin).alias("origin"), origin_id, *READING_COLUMNS)
    )


def convert_archive_to_history(archive: DataFrame) -> DataFrame:
    """Convert archived readings, which are already validated, to the history schema."""
    return _to_history_rows(archive, "history")


def convert_feed_to_history(feed: DataFrame) -> DataFrame:
    """Convert the valid rows of a feed to the history schema."""
    return _to_history_rows(feed.filter(is_valid()), "feed")


def get_history_sort_order() -> list[Column]:
    """Return the sort keys for ingestion order: archive rows first, then feed rows in arrival order."""
    return [col("origin") == "feed", col("origin_id")]


def build_merged_history(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge ``feed`` into ``archive``, keeping the first row per city and day."""
    combined = convert_archive_to_history(archive).unionByName(
        convert_feed_to_history(feed)
    )
    return keep_first_per_key(combined, CITY_DAY_KEY, get_history_sort_order()).select(
        *combined.columns
    )
