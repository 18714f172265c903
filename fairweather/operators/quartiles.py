"""Exact quartiles and box plot statistics for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module counts the
values first, then uses a distributed running total of the counts to find the value at each position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    when,
)

from fairweather.functions.numeric import TOLERANCE
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import RangePartitionedRows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Outlier fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def _count_values(
    df: DataFrame, by: Sequence[str], measure: str
) -> RangePartitionedRows:
    counts = (
        df.dropna(subset=[*by, measure])
        .groupBy(*by, col(measure).cast("double").alias("value"))
        .agg(count("*").alias("copies"))
    )
    return RangePartitionedRows(counts, by, ["value"])


def _interpolate_quantile(quantile: float) -> Column:
    position = (col("group_total") - 1) * quantile
    lower = F.min(when(col("running_total") > floor(position), col("value")))
    upper = F.min(when(col("running_total") > ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def _compute_quartiles_from_counts(
    counts: RangePartitionedRows, by: Sequence[str]
) -> DataFrame:
    return (
        counts.with_running_total(col("copies"))
        .groupBy(*by)
        .agg(
            F.sum("copies").alias("n_values"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in QUARTILES.items()
            ),
        )
    )


def _with_fences(quartiles: DataFrame) -> DataFrame:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    )


def _get_outlier_side(value: Column) -> Column:
    too_low = value < col("fence_low") - TOLERANCE
    too_high = value > col("fence_high") + TOLERANCE
    return when(too_low, "low").when(too_high, "high")


def compute_quartiles(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute ``n_values``, ``q1``, ``median`` and ``q3`` per group, using linear interpolation.

    Rows with a missing key or measure are excluded, as in the other functions of this module.
    """
    return _compute_quartiles_from_counts(_count_values(df, by, measure), by)


def compute_box_plot_stats(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and the outlier count per group."""
    counts = _count_values(df, by, measure)
    is_inlier = _get_outlier_side(col("value")).isNull()
    return (
        lookup(
            counts.rows, _with_fences(_compute_quartiles_from_counts(counts, by)), by
        )
        .groupBy(*by, "n_values", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("copies"))).alias("n_outliers"),
        )
    )


def find_outliers(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return the rows outside their group's fences, with ``fence_low``, ``fence_high`` and the outlier ``side``."""
    fences = _with_fences(compute_quartiles(df, by, measure)).select(
        *by, "fence_low", "fence_high"
    )
    return (
        lookup(df.dropna(subset=[measure]), fences, by)
        .select(
            *df.columns,
            "fence_low",
            "fence_high",
            _get_outlier_side(col(measure)).alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def estimate_quartiles(
    df: DataFrame, by: Sequence[str], measure: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate quartiles in one pass using a mergeable sketch. The count, ``lowest`` and ``highest`` are exact.

    ``rank_error`` is the maximum rank error of an estimate, as a fraction of the group size.
    """
    approx_quartiles = percentile_approx(
        measure, list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        df.dropna(subset=[*by, measure])
        .groupBy(*by)
        .agg(
            count("*").alias("n_values"),
            F.min(measure).alias("lowest"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max(measure).alias("highest"),
        )
    )
