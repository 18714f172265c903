"""Destination rankings, profiles and month recommendations from scored monthly climate data.

Every function first aggregates by city or city-month. Rows with a null city are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    collate,
    collect_list,
    concat_ws,
    count,
    desc,
    element_at,
    lag,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
)

from fairweather.functions.bands import CLIMATE_SCALE, Scale
from fairweather.functions.dates import is_valid_month, month_name, season
from fairweather.functions.labels import score_text
from fairweather.functions.numeric import rounded_sort_key
from fairweather.operators.ranking import (
    get_best_and_worst_months,
    with_rank,
    get_top_k_per_group,
)


def _filter_non_null_city(scored: DataFrame) -> DataFrame:
    return scored.filter(col("city").isNotNull())


def _filter_valid_city_month(scored: DataFrame) -> DataFrame:
    return _filter_non_null_city(scored).filter(is_valid_month(col("obs_month")))


def _compute_mean_scores(scored: DataFrame, *group_by: Column | str) -> DataFrame:
    return scored.groupBy(*group_by).agg(
        count("*").alias("n_rows"), avg("score").alias("avg_score")
    )


def rank_cities_by_score(scored: DataFrame) -> DataFrame:
    """Rank all cities by mean score, highest first."""
    return with_rank(
        _compute_mean_scores(_filter_non_null_city(scored), "city"),
        [desc("avg_score"), "city"],
    )


def rank_cities_by_precipitation(scored: DataFrame) -> DataFrame:
    """Rank all cities by mean precipitation, driest first and nulls last."""
    precipitation = col("precipitation_mm")
    grouped = _filter_non_null_city(scored).groupBy("city")
    means = grouped.agg(
        count(precipitation).alias("n_values"),
        avg(precipitation).alias("avg_precipitation"),
    )
    return with_rank(
        means, [rounded_sort_key(col("avg_precipitation")).asc_nulls_last(), "city"]
    )


def get_top_cities_by_month(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` cities per calendar month by mean score; ties go to the city with more rows."""
    means = _compute_mean_scores(_filter_valid_city_month(scored), "obs_month", "city")
    top_cities = get_top_k_per_group(
        means, [desc("avg_score"), desc("n_rows"), "city"], limit, by=["obs_month"]
    )
    return top_cities.select("obs_month", "rank", "city", "avg_score", "n_rows")


def build_score_matrix(scored: DataFrame) -> DataFrame:
    """Pivot each city's mean score per calendar month into columns ``m01`` to ``m12`` for the heat map."""
    # Conditional aggregation needs one shuffle, whereas ``pivot`` needs two.
    monthly_means = (
        avg(when(col("obs_month") == month, col("score"))).alias(f"m{month:02}")
        for month in range(1, 13)
    )
    return _filter_valid_city_month(scored).groupBy("city").agg(*monthly_means)


def compute_criteria_profile(
    climate: DataFrame, scale: Scale = CLIMATE_SCALE
) -> DataFrame:
    """Compute each city's mean points per criterion as a percentage of its maximum, for the radar chart."""
    percentages = (
        (100 * avg(criterion.points()) / criterion.most_points).alias(f"{name}_pct")
        for name, criterion in scale.items()
    )
    return (
        _filter_non_null_city(climate)
        .groupBy("city")
        .agg(count("*").alias("n_rows"), *percentages)
    )


def seasonal_trend(scored: DataFrame) -> DataFrame:
    """Compute the mean score per city, season and year, and its change since the previous year with data."""
    valid_df = _filter_valid_city_month(scored).filter(col("obs_year").isNotNull())
    season_window = Window.partitionBy("city", "season").orderBy("obs_year")
    return _compute_mean_scores(
        valid_df, "city", season(col("obs_month")).alias("season"), "obs_year"
    ).withColumns(
        {
            "previous_year": lag("obs_year").over(season_window),
            "score_change": col("avg_score") - lag("avg_score").over(season_window),
        }
    )


def _compute_city_month_scores(scored: DataFrame) -> DataFrame:
    """Return up to 13 score rows per city: one per calendar month, plus a null month for missing or invalid ones."""
    month = when(is_valid_month(col("obs_month")), col("obs_month")).alias("obs_month")
    city_window = Window.partitionBy("city")
    return (
        _filter_non_null_city(scored)
        .groupBy("city", month)
        .agg(F.sum("score").alias("points"), count("*").alias("n_rows"))
        .select(
            "city",
            "obs_month",
            month_name(col("obs_month")).alias("month_name"),
            (col("points") / col("n_rows")).alias("month_score"),
            (
                F.sum("points").over(city_window) / F.sum("n_rows").over(city_window)
            ).alias("city_score"),
        )
    )


def recommend_months(scored: DataFrame, limit: int = 3) -> DataFrame:
    """Return each city's ``limit`` best and worst months, with its mean score over all its rows."""
    month_scores = _compute_city_month_scores(scored).filter(
        col("obs_month").isNotNull()
    )
    return get_best_and_worst_months(
        month_scores, col("month_score"), limit, by=["city"]
    ).select(
        "city", "side", "rank", "obs_month", "month_name", "month_score", "city_score"
    )


def build_best_month_lists(scored: DataFrame, limit: int = 3) -> DataFrame:
    """Return each city's overall mean score and its top ``limit`` months as a string like ``7,6,9``; null if none."""
    entry = when(col("obs_month").isNotNull(), struct(-col("month_score"), "obs_month"))
    top_months = F.slice(sort_array(collect_list(entry)), 1, limit)["obs_month"].cast(
        "array<string>"
    )
    month_list = nullif(array_join(top_months, ","), lit("")).alias("best_months")
    return (
        _compute_city_month_scores(scored)
        .groupBy("city")
        .agg(F.max("city_score").alias("city_score"), month_list)
    )


def backtest_recommendations(scored: DataFrame, limit: int = 3) -> DataFrame:
    """Evaluate the top ``limit`` months of all prior years against each year of a city, excluding its first.

    ``n_hits`` counts the recommended months that were also in that year's top ``limit``. Ties go to the earlier month.
    """
    months = range(1, 13)
    totals = {
        f"{metric}{month}": F.sum(when(col("obs_month") == month, value))
        for month in months
        for metric, value in (("points", col("score")), ("rows", 1))
    }
    valid_df = _filter_valid_city_month(scored).filter(col("obs_year").isNotNull())
    yearly_totals = valid_df.groupBy("city", "obs_year").agg(
        *(total.alias(name) for name, total in totals.items())
    )
    prior_years_window = (
        Window.partitionBy("city")
        .orderBy("obs_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    yearly_totals = yearly_totals.withColumns(
        {f"earlier_{name}": F.sum(name).over(prior_years_window) for name in totals}
    )

    def get_top_months(prefix: str) -> Column:
        means = {
            month: col(f"{prefix}points{month}") / col(f"{prefix}rows{month}")
            for month in months
        }
        entries = (
            struct((-mean).alias("order"), lit(month).alias("month"))
            for month, mean in means.items()
        )
        non_null_entries = F.filter(
            array(*entries), lambda entry: entry["order"].isNotNull()
        )
        return F.slice(sort_array(non_null_entries), 1, limit)["month"]

    def compute_mean_score(selected_months: Column) -> Column:
        def sum_metric(metric: str) -> Column:
            by_month = array(
                *(coalesce(f"{metric}{month}", lit(0)) for month in months)
            )
            return aggregate(
                selected_months,
                lit(0.0),
                lambda acc, month: acc + element_at(by_month, month),
            )

        return try_divide(sum_metric("points"), sum_metric("rows"))

    recommended = col("advised")
    return (
        yearly_totals.filter(
            coalesce(*(f"earlier_rows{month}" for month in months)).isNotNull()
        )
        .withColumn("advised", get_top_months("earlier_"))
        .select(
            "city",
            "obs_year",
            array_join(recommended.cast("array<string>"), ",").alias(
                "recommended_months"
            ),
            size(array_intersect(recommended, get_top_months(""))).alias("n_hits"),
            compute_mean_score(recommended).alias("recommended_score"),
            compute_mean_score(array_except(lit(list(months)), recommended)).alias(
                "other_score"
            ),
        )
    )


def format_recommendations(scored: DataFrame, limit: int = 3) -> DataFrame:
    """Format the same recommendations as ``recommend_months`` as text, one row per city."""
    # Use an explicit collation so that uppercasing does not depend on the JVM's default locale.
    heading = upper(collate("city", "en")).cast("string")
    line = concat_ws(" : ", "month_name", score_text(col("month_score")))

    def format_month_list(sort_key: Column) -> Column:
        entries = collect_list(
            when(col("obs_month").isNotNull(), struct(sort_key, "obs_month", "line"))
        )
        return array_join(F.slice(sort_array(entries), 1, limit)["line"], "; ")

    return (
        _compute_city_month_scores(scored)
        .withColumn("line", line)
        .groupBy("city")
        .agg(
            heading.alias("heading"),
            score_text(F.max("city_score")).alias("annual_text"),
            format_month_list(-col("month_score")).alias("best_text"),
            format_month_list(col("month_score")).alias("worst_text"),
        )
    )
