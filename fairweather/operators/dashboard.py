"""Dashboard metrics, computed in batch for all saved profiles.

``months`` is each city's typical year: at most one row per city and calendar month. Profiles are skewed
towards a few popular cities, so ``months`` is always the lookup side of the join. After that join,
rows are grouped by profile, which distributes them evenly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    avg,
    col,
    count,
    datediff,
    explode,
    lag,
    lit,
    month,
    size,
    struct,
    when,
)

from fairweather.functions.dates import FRENCH_MONTHS, FRENCH_MONTHS_SHORT, month_name
from fairweather.functions.numeric import (
    TOLERANCE,
    Bounds,
    rounded_sort_key,
    nan_to_null,
    round_half_even,
)
from fairweather.functions.preference import (
    DEFAULT_PREFERENCES,
    PREFERENCE_FIELDS,
    PreferenceComponents,
    Preferences,
    compute_preference_components,
    preference_score,
)
from fairweather.operators.cities import filter_tracked_cities
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import (
    get_best_and_worst_months,
    with_rank,
    get_top_k_per_group,
)

# Ranges that displayed values are clamped to, in °C, mm, km/h and %.
DISPLAY_RANGES = {
    "temperature": Bounds(low=-10),
    "precipitation": Bounds(low=0),
    "wind_speed": Bounds(low=0),
    "humidity": Bounds(0, 100),
}
WEATHER_COLUMNS = ("temperature", "precipitation", "wind_speed")
_AVG_SOURCE_COLUMNS = dict(
    zip(
        ("avg_temperature", "avg_precipitation", "avg_wind_kmh"),
        WEATHER_COLUMNS,
        strict=True,
    )
)


def compute_typical_year(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Build the dashboard input: mean weather per tracked city and calendar month, from one row per city and day."""

    def avg_measure(measure: str) -> Column:
        raw_mean = avg(nan_to_null(measure))
        return (
            when(F.abs(raw_mean) <= TOLERANCE, 0.0).otherwise(raw_mean).alias(measure)
        )

    grouped = history.filter(col("obs_date").isNotNull()).groupBy(
        "city", month("obs_date").alias("obs_month")
    )
    means = grouped.agg(*map(avg_measure, DISPLAY_RANGES), count("*").alias("n_days"))
    return filter_tracked_cities(means, cities).withColumnRenamed("city", "city_name")


def compute_month_scores(months: DataFrame) -> DataFrame:
    """Build the base table: French month names, clamped measures and the default score of the unclamped values."""
    return months.select(
        "city_name",
        "obs_month",
        month_name(col("obs_month"), FRENCH_MONTHS).alias("month_name"),
        month_name(col("obs_month"), FRENCH_MONTHS_SHORT).alias("month_short"),
        *(
            bounds.clamp(col(name)).alias(name)
            for name, bounds in DISPLAY_RANGES.items()
        ),
        preference_score(*map(nan_to_null, WEATHER_COLUMNS)).alias("score"),
    )


def build_chart_series(months: DataFrame) -> DataFrame:
    """Unpivot the base table to long format, with one ``series`` per city and measure and the value in ``y``."""
    unpivoted = compute_month_scores(months).unpivot(
        ["city_name", "obs_month"], [*WEATHER_COLUMNS, "score"], "series", "y"
    )
    return unpivoted.select("city_name", "series", "obs_month", "y")


def get_city_options(months: DataFrame) -> DataFrame:
    """Return the selectable cities, ranked by name in code point order."""
    counts = months.groupBy("city_name").agg(count("*").alias("n_months"))
    return with_rank(counts, ["city_name"]).select("city_name", "rank", "n_months")


def _get_city_month_scores(months: DataFrame) -> DataFrame:
    return compute_month_scores(months).withColumnRenamed("city_name", "city")


def _score_profile_months(
    profiles: DataFrame, city: Column, months: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per profile and month of its ``city``, with the profile's ``score`` and its three components."""
    profile_cities = profiles.select(
        "profile_id", *PREFERENCE_FIELDS, city.alias("city")
    )
    weather = _get_city_month_scores(months).select(
        "city", "obs_month", *WEATHER_COLUMNS
    )
    score_args = (*map(col, WEATHER_COLUMNS), Preferences.from_columns())
    scores = {
        **compute_preference_components(*score_args)._asdict(),
        "score": preference_score(*score_args),
    }
    return lookup(profile_cities, weather, ["city"], how).withColumns(scores)


def kpis(profiles: DataFrame, months: DataFrame) -> DataFrame:
    """Compute the mean weather and personalized score of each profile's city; null if the city has no monthly data."""
    return (
        _score_profile_months(profiles, col("selected_city"), months, "left")
        .groupBy("profile_id", "city")
        .agg(
            count("obs_month").alias("n_months"),
            *(
                avg(measure).alias(avg_name)
                for avg_name, measure in _AVG_SOURCE_COLUMNS.items()
            ),
            avg(when(col("obs_month").isNotNull(), col("score"))).alias("avg_score"),
        )
    )


def compute_personalized_scores(profiles: DataFrame, months: DataFrame) -> DataFrame:
    """Compute each profile's score and its three components for every month of the selected city."""
    scored = _score_profile_months(profiles, col("selected_city"), months)
    return scored.select(
        "profile_id", "city", "obs_month", *PreferenceComponents._fields, "score"
    )


def get_profile_best_and_worst_months(
    profiles: DataFrame, months: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the ``limit`` best and worst months in each profile's selected city, with their weather."""
    scored = _score_profile_months(profiles, col("selected_city"), months)
    return get_best_and_worst_months(
        scored, rounded_sort_key(col("score")), limit, by=["profile_id"]
    ).select(
        "profile_id", "side", "rank", "city", "obs_month", "score", *WEATHER_COLUMNS
    )


def _explode_followed_cities() -> Column:
    return explode(array_union(array("selected_city"), "compared_cities"))


def with_previous_day_weather(days: DataFrame) -> DataFrame:
    """Add the city's weather on the previous calendar day as ``before``; null if that day is missing."""
    city_window = Window.partitionBy("city").orderBy("obs_date")
    is_consecutive = datediff("obs_date", lag("obs_date").over(city_window)) == 1
    previous_weather = when(
        is_consecutive, lag(struct(*WEATHER_COLUMNS)).over(city_window)
    )
    return days.withColumn("before", previous_weather)


def opportunities(
    profiles: DataFrame, weather: DataFrame, min_score: float
) -> DataFrame:
    """Return the days on which a profile's score for a followed city reaches ``min_score`` but did not the day before.

    ``weather`` must come from ``with_previous_day_weather``, which avoids shuffling the many profile-day rows.
    """
    preferences = Preferences.from_columns()
    weighted_profiles = profiles.filter(
        (preferences.temp_weight != 0)
        | (preferences.rain_weight != 0)
        | (preferences.wind_weight != 0)
    )
    followed_cities = weighted_profiles.select(
        "profile_id", *PREFERENCE_FIELDS, _explode_followed_cities().alias("city")
    )
    score = preference_score(*map(col, WEATHER_COLUMNS), preferences)
    previous_score = preference_score(
        *(col("before")[measure] for measure in WEATHER_COLUMNS), preferences
    )
    crossed_threshold = (
        rounded_sort_key(score) >= rounded_sort_key(lit(min_score))
    ) & (
        col("before").isNull()
        | (rounded_sort_key(previous_score) < rounded_sort_key(lit(min_score)))
    )
    matches = lookup(followed_cities, weather, ["city"]).filter(crossed_threshold)
    return matches.select(
        "profile_id", "city", "obs_date", score.alias("score"), *WEATHER_COLUMNS
    )


def build_trip_shortlist(
    profiles: DataFrame, months: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each profile's top ``limit`` city-months among its selected and compared cities."""
    order_by = [rounded_sort_key(col("score")).desc(), "obs_month", "city"]
    top_months = get_top_k_per_group(
        _score_profile_months(profiles, _explode_followed_cities(), months),
        order_by,
        limit,
        by=["profile_id"],
    )
    return top_months.select("profile_id", "rank", "city", "obs_month", "score")


def _explode_compared_cities(profiles: DataFrame) -> DataFrame:
    city_names = array_distinct(array_compact("compared_cities"))
    return profiles.select(
        "profile_id", explode(when(size(city_names) >= 2, city_names)).alias("city")
    )


def build_comparison_table(profiles: DataFrame, months: DataFrame) -> DataFrame:
    """Return each city's rounded mean default score and weather, for profiles that compare two or more cities."""
    source_columns = {"avg_score": "score", **_AVG_SOURCE_COLUMNS}
    avg_exprs = (
        round_half_even(avg(measure), 1).alias(avg_name)
        for avg_name, measure in source_columns.items()
    )
    city_means = _get_city_month_scores(months).groupBy("city").agg(*avg_exprs)
    return lookup(_explode_compared_cities(profiles), city_means, ["city"]).select(
        "profile_id", *city_means.columns
    )


def build_comparison_chart(profiles: DataFrame, months: DataFrame) -> DataFrame:
    """Return each city's monthly series of default scores, for profiles that compare two or more cities."""
    series = _get_city_month_scores(months).select(
        "city", "obs_month", "month_name", "score"
    )
    return lookup(_explode_compared_cities(profiles), series, ["city"]).select(
        "profile_id", *series.columns
    )


class TravellerView(NamedTuple):
    """Dashboard tables for a single traveller."""

    kpis: DataFrame
    months: DataFrame
    comparison: DataFrame


def build_traveller_view(
    months: DataFrame,
    city: str,
    preferences: Preferences = DEFAULT_PREFERENCES,
    compare_with: Sequence[str] = (),
    limit: int = 3,
) -> TravellerView:
    """Build the dashboard tables for a traveller without a saved profile, reading only the requested cities."""
    city_names = [city, *compare_with]
    profile = months.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("profile_id"),
        lit(city).alias("selected_city"),
        *(lit(getattr(preferences, name)).alias(name) for name in PREFERENCE_FIELDS),
        lit(city_names).alias("compared_cities"),
    )
    city_months = months.filter(col("city_name").isin(city_names))
    tables = (
        kpis(profile, city_months),
        get_profile_best_and_worst_months(profile, city_months, limit),
        build_comparison_table(profile, city_months),
    )
    return TravellerView(*(table.drop("profile_id") for table in tables))
