"""Data quality checks for the completeness, freshness and plausibility of stored data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    when,
)

from fairweather.operators.cities import get_tracked_city_names

MAX_FRESHNESS_DAYS = 2
MIN_MEAN_SCORE = 50

# Issue messages as they appear in the published report.
STALE_ISSUE = "Données pas assez récentes"
LOW_SCORE_ISSUE = "Score global faible"


def build_overall_report(history: DataFrame, run_date: date) -> DataFrame:
    """Summarize scored days in one row: record count, city coverage, mean score, freshness and ``issues``.

    Rows with a null city count as one additional city. A null metric is not reported as an issue.
    """
    days = history.select(
        "city", lit(1).alias("n_days"), col("score").alias("points"), "obs_date"
    )
    return build_report_from_totals(
        days.withColumnRenamed("obs_date", "last_date"), run_date
    )


def build_report_from_totals(totals: DataFrame, run_date: date) -> DataFrame:
    """Like ``build_overall_report``, for pre-aggregated ``city``, ``n_days``, ``points`` and ``last_date`` rows."""
    per_city = totals.groupBy("city").agg(
        F.sum("n_days").alias("n_rows"),
        F.sum("points").alias("points"),
        F.max("last_date").alias("last_date"),
    )
    issues = array(
        when(col("freshness_days") > MAX_FRESHNESS_DAYS, STALE_ISSUE),
        when(col("avg_score") < MIN_MEAN_SCORE, LOW_SCORE_ISSUE),
    )
    return per_city.agg(
        lit(run_date).alias("run_date"),
        coalesce(F.sum("n_rows"), lit(0)).alias("total_records"),
        count("*").alias("cities_covered"),
        (F.sum("points") / F.sum("n_rows")).alias("avg_score"),
        datediff(lit(run_date), F.max("last_date")).alias("freshness_days"),
    ).withColumn("issues", array_compact(issues))


def build_city_report(days: DataFrame, cities: DataFrame, run_date: date) -> DataFrame:
    """Report the date range, gaps, mean score and freshness per tracked city. A city with no data is ``stale``."""
    city_stats = days.groupBy("city").agg(
        count("*").alias("n_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        (datediff(F.max("obs_date"), F.min("obs_date")) + 1 - count("*")).alias(
            "missing_days"
        ),
        avg("score").alias("avg_score"),
        datediff(lit(run_date), F.max("obs_date")).alias("freshness_days"),
    )
    flags = {
        "stale": col("freshness_days") > MAX_FRESHNESS_DAYS,
        "low_score": col("avg_score") < MIN_MEAN_SCORE,
    }
    return (
        get_tracked_city_names(cities)
        .join(city_stats.withColumns(flags), "city", "left")
        .fillna({"n_days": 0, "stale": True, "low_score": False})
    )


def find_key_conflicts(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys of ``batch`` that are duplicated or already in ``stored``. Keys with a null never conflict."""

    def count_by_key(df: DataFrame, count_column: str) -> DataFrame:
        return (
            df.dropna(subset=list(key))
            .groupBy(*key)
            .agg(count("*").alias(count_column))
        )

    already_stored = col("stored_rows") > 0
    return (
        count_by_key(batch, "batch_rows")
        .join(count_by_key(stored, "stored_rows"), list(key), "left")
        .fillna({"stored_rows": 0})
        .filter(already_stored | (col("batch_rows") > 1))
        .withColumn(
            "reason",
            when(already_stored, "already_stored").otherwise("repeated_in_batch"),
        )
    )
