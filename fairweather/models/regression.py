"""Per-group least-squares regression on a few features, solved from Spark covariance aggregates."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    sin,
    sqrt,
    try_divide,
    when,
)


def annual_fourier_features(years: Column) -> dict[str, Column]:
    """Return cosine and sine features with a one-year period, keyed by the names of their weight columns."""
    angle = 2 * math.pi * years
    return {"cos_weight": cos(angle), "sin_weight": sin(angle)}


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    return sum(
        (-1) ** index
        * entry
        * _determinant([[*row[:index], *row[index + 1 :]] for row in other_rows])
        for index, entry in enumerate(first_row)
    )


def fit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
    ridge: float = 0.0,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Regress ``target`` on a few ``features`` per group, returning ``n_values``, ``intercept``, weights and ``rmse``.

    ``ridge`` scales the L2 penalty added to the sum of squared errors. Weights are null where the system is
    singular. ``extra_aggs`` are additional aggregates to compute per group. Inputs must not be null.
    """
    variables = {**features, "target": target}
    pairs = combinations_with_replacement(sorted(variables), 2)
    moments = {f"_mean_{name}": avg(value) for name, value in variables.items()}
    moments |= {
        f"_cov_{a}_{b}": covar_pop(variables[a], variables[b]) for a, b in pairs
    }

    def covariance(*names: str) -> Column:
        return col("_cov_" + "_".join(sorted(names)))

    penalty = ridge / col("n_values")
    normal_matrix = [
        [covariance(a, b) + (penalty if a == b else 0) for b in features]
        for a in features
    ]
    rhs = [covariance(name, "target") for name in features]
    # Solve with Cramer's rule. The matrix is symmetric, so a row can be replaced instead of a column.
    weights = {
        name: try_divide(
            _determinant([*normal_matrix[:index], rhs, *normal_matrix[index + 1 :]]),
            col("_determinant"),
        )
        for index, name in enumerate(features)
    }
    intercept = col("_mean_target") - sum(
        col(name) * col(f"_mean_{name}") for name in features
    )
    explained_variance = sum(
        col(name) * (covariance(name, "target") + penalty * col(name))
        for name in features
    )
    mse = covariance("target", "target") - explained_variance
    return (
        df.groupBy(*group_cols)
        .agg(
            count("*").alias("n_values"),
            *extra_aggs,
            *(value.alias(name) for name, value in moments.items()),
        )
        .withColumn("_determinant", _determinant(normal_matrix))
        .withColumns(weights)
        .withColumns(
            {"intercept": intercept, "rmse": sqrt(when(mse < 0, 0.0).otherwise(mse))}
        )
        .drop("_determinant", *moments)
    )
