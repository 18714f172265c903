"""Scoring, range clamping and summary statistics for monthly climate data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    stddev_samp,
    struct,
)

from fairweather.functions.bands import CLIMATE_SCALE, Scale, banded_score
from fairweather.functions.dates import month_name, month_start
from fairweather.functions.labels import CATEGORIES, score_category, score_color
from fairweather.functions.numeric import Bounds, nan_to_null, round_half_even
from fairweather.operators.quartiles import QUARTILES, compute_quartiles
from fairweather.operators.ranking import get_global_top_k

ID_COLUMNS = ("climate_id", "city", "obs_year", "obs_month")
FRACTIONAL_MEASURES = (
    "temperature_avg",
    "precipitation_mm",
    "wind_speed_kmh",
    "humidity_percent",
)
MEASURES = (*FRACTIONAL_MEASURES, "sunny_days")

# Valid ranges for the monthly measures.
ALLOWED_RANGES = {
    "precipitation_mm": Bounds(low=0),
    "wind_speed_kmh": Bounds(low=0),
    "humidity_percent": Bounds(30, 90),
    "sunny_days": Bounds(5, 25),
}

# Thresholds for ideal travel weather, in °C, mm per month, km/h and sunny days per month.
IDEAL_TEMPERATURE = Bounds(22, 28)
IDEAL_RAIN_BELOW = 50
IDEAL_WIND_BELOW = 20
IDEAL_SUN_ABOVE = 20


def replace_nan_with_null(climate: DataFrame) -> DataFrame:
    """Replace NaN measures with null."""
    return climate.withColumns(
        {name: nan_to_null(name) for name in FRACTIONAL_MEASURES}
    )


def with_climate_score(climate: DataFrame, scale: Scale = CLIMATE_SCALE) -> DataFrame:
    """Add the banded ``score`` and replace NaN measures with null. Produces the ``scored`` input of other functions."""
    return replace_nan_with_null(climate.withColumn("score", banded_score(scale)))


def with_score_breakdown(climate: DataFrame, scale: Scale = CLIMATE_SCALE) -> DataFrame:
    """Add month labels, the points per criterion, the ``score`` and its ``category``."""
    points = {f"{name}_points": criterion.points() for name, criterion in scale.items()}
    labels = {
        "month_name": month_name(col("obs_month")),
        "month_start": month_start(col("obs_year"), col("obs_month")),
    }
    return replace_nan_with_null(
        climate.withColumns({**labels, **points})
        .withColumn("score", sum(map(col, points)))
        .withColumn("category", score_category(col("score")))
    )


def clamp_measures(
    climate: DataFrame, ranges: Mapping[str, Bounds] = ALLOWED_RANGES
) -> DataFrame:
    """Clamp measures to their allowed ranges, and count each row's clamped values in ``n_clamped``."""
    out_of_range = (
        bounds.contains(nan_to_null(name)).eqNullSafe(False)
        for name, bounds in ranges.items()
    )
    counted = climate.withColumn(
        "n_clamped", sum((flag.cast("int") for flag in out_of_range), lit(0))
    )
    return counted.withColumns(
        {name: bounds.clamp(col(name)) for name, bounds in ranges.items()}
    )


def flag_ideal_conditions(climate: DataFrame) -> DataFrame:
    """Flag whether each month meets each ideal-weather criterion, and all four. Nulls evaluate to false."""
    checks = {
        "ideal_temperature": IDEAL_TEMPERATURE.contains(col("temperature_avg")),
        "ideal_rain": col("precipitation_mm") < IDEAL_RAIN_BELOW,
        "ideal_wind": col("wind_speed_kmh") < IDEAL_WIND_BELOW,
        "ideal_sun": col("sunny_days") > IDEAL_SUN_ABOVE,
    }
    flagged = climate.select(
        *ID_COLUMNS,
        *(check.eqNullSafe(True).alias(name) for name, check in checks.items()),
    )
    return flagged.withColumn("all_ideal", reduce(and_, map(col, checks)))


def get_preview(climate: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows in stored order (by ``climate_id``)."""
    return get_global_top_k(
        replace_nan_with_null(climate), ["climate_id"], n_rows
    ).select("rank", *climate.columns)


def summarize_dataset(climate: DataFrame) -> DataFrame:
    """Return a single row with the row count, city count, year range, mean score and column names."""
    return with_climate_score(climate).agg(
        count("*").alias("n_rows"),
        count_distinct("city").alias("n_cities"),
        F.min("obs_year").alias("first_year"),
        F.max("obs_year").alias("last_year"),
        avg("score").alias("avg_score"),
        lit(",".join(climate.columns)).alias("column_names"),
    )


def describe(
    scored: DataFrame, measures: Sequence[str] = (*MEASURES, "score")
) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and exact quartiles, to two decimals."""
    numeric_df = scored.select(*(col(name).cast("double") for name in measures))
    measure_stats = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            avg(name).alias("mean_value"),
            stddev_samp(name).alias("std_value"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in measures
    )
    quartiles = compute_quartiles(
        numeric_df.unpivot([], list(measures), "measure", "amount"),
        ["measure"],
        "amount",
    )
    stat_columns = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
    return (
        numeric_df.agg(array(*measure_stats).alias("moments"))
        .select(inline("moments"))
        .join(quartiles.drop("n_values"), "measure", "left")
        .select(
            "measure",
            "n_values",
            *(round_half_even(col(name), 2).alias(name) for name in stat_columns),
        )
    )


def count_by_category(scored: DataFrame) -> DataFrame:
    """Count the rows in each score category, omitting empty categories."""
    return scored.groupBy(score_category(col("score")).alias("category")).agg(
        count("*").alias("n_rows")
    )


def rank_categories(scored: DataFrame) -> DataFrame:
    """Rank score categories by row count, most frequent first."""
    return get_global_top_k(
        count_by_category(scored), [-col("n_rows"), "category"], len(CATEGORIES)
    )


def month_climatology(scored: DataFrame) -> DataFrame:
    """Compute mean score, temperature and precipitation across cities for all twelve months, with a score colour."""
    means = scored.groupBy("obs_month").agg(
        count("*").alias("n_rows"),
        avg("score").alias("avg_score"),
        avg("temperature_avg").alias("avg_temperature"),
        avg("precipitation_mm").alias("avg_precipitation"),
    )
    month = col("id").cast("int")
    return (
        scored.sparkSession.range(1, 13, numPartitions=1)
        .select(month.alias("obs_month"), month_name(month).alias("month_name"))
        .join(means, "obs_month", "left")
        .fillna({"n_rows": 0})
        .withColumn("color", score_color(col("avg_score")))
    )


def summarize_scores_by_degree(scored: DataFrame) -> DataFrame:
    """Aggregate score and precipitation into one-degree temperature bins for the scatter plot."""
    return (
        scored.filter(col("temperature_avg").isNotNull())
        .groupBy(floor("temperature_avg").alias("degree"))
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            avg("precipitation_mm").alias("avg_precipitation"),
        )
    )
