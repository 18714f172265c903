"""Cluster cities into climate types by running k-means on their annual temperature curves.

Clusters are initialised as equal-sized buckets of cities ordered by annual mean, and no iteration increases the
within-cluster variance. This initialisation needs no random seed and makes the result independent of partitioning.
Each iteration is one aggregation over the checkpointed curves and collects one centroid per cluster.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    lit,
    sqrt,
    when,
)

from fairweather.functions.numeric import TOLERANCE, rounded_sort_key, finite
from fairweather.models.centres import (
    Centroids,
    mean_vector,
    nearest_centroid_index,
    squared_distances,
)
from fairweather.operators.ranking import RangePartitionedRows
from fairweather.session import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

N_CLUSTERS = 6
# K-means has converged once at most this fraction of cities would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 300
_MONTHS_PER_YEAR = 12


def build_annual_curves(climate: DataFrame) -> DataFrame:
    """Return the ``curve`` of monthly mean temperatures and ``annual_mean`` for each city with all twelve months."""
    temperature = finite(col("temperature_avg"))
    monthly_means = (
        avg(when(col("obs_month") == month + 1, temperature))
        for month in range(_MONTHS_PER_YEAR)
    )
    total = aggregate("curve", lit(0.0), lambda acc, mean: acc + mean)
    return (
        climate.filter(col("city").isNotNull())
        .groupBy("city")
        .agg(array(*monthly_means).alias("curve"))
        .withColumn("annual_mean", total / _MONTHS_PER_YEAR)
        .filter(col("annual_mean").isNotNull())
    )


def _compute_centroids(
    curves: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[dict[int, list[float]], float]:
    """Return the centroid of each non-empty cluster and the fraction of cities that were reassigned."""
    cluster_stats = (
        curves.select(
            "curve", assignment.alias("number"), prev_assignment.alias("earlier")
        )
        .groupBy("number")
        .agg(
            mean_vector(col("curve"), _MONTHS_PER_YEAR).alias("centre"),
            count("*").alias("size"),
            count_if(col("number") != col("earlier")).alias("newcomers"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.newcomers for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    # Round off floating-point error from summation order, so identical curves give identical centroids.
    return {
        row.number: [round(mean, 10) for mean in row.centre] for row in cluster_stats
    }, reassigned_fraction


def _reseed_empty_clusters(
    curves: DataFrame, centroids: dict[int, list[float]], k: int
) -> tuple[Centroids, bool]:
    """Reseed empty clusters at the farthest curves. Return all ``k`` centroids and whether any seed is a new point."""
    centroids, reseeded = dict(centroids), False
    for cluster_id in set(range(k)) - set(centroids):
        min_distance = array_min(
            squared_distances(col("curve"), list(centroids.values()))
        ).alias("gap")
        farthest = (
            curves.select("city", "curve", min_distance)
            .orderBy(desc("gap"), "city")
            .first()
        )
        centroids[cluster_id] = [round(mean, 10) for mean in farthest.curve]
        reseeded |= farthest.gap > TOLERANCE**2
    return [centroids[cluster_id] for cluster_id in range(k)], reseeded


def _settle(curves: DataFrame, assignment: Column, k: int) -> tuple[Column, Column]:
    """Run k-means from ``assignment`` to convergence. Return the final assignment and the distance to its centroid."""
    means, _ = _compute_centroids(curves, assignment, assignment)
    if not means:
        return assignment, lit(0.0)
    for iteration in range(1, MAX_ITERATIONS + 1):
        centroids, reseeded = _reseed_empty_clusters(curves, means, k)
        distances = squared_distances(col("curve"), centroids)
        next_assignment = nearest_centroid_index(distances)
        means, reassigned_fraction = _compute_centroids(
            curves, next_assignment, assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and not reseeded:
            log.info("The climate groups settled after %d passes", iteration)
            return assignment, sqrt(get(distances, assignment))
        assignment = next_assignment
    raise RuntimeError(
        f"The climate groups did not settle within {MAX_ITERATIONS} passes."
    )


def cluster_cities(climate: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """Assign each city a ``cluster_id`` in ``[0, k)`` and compute its ``distance`` to that cluster's centroid."""
    by_annual_mean = RangePartitionedRows(
        build_annual_curves(climate), (), [rounded_sort_key(col("annual_mean")), "city"]
    )
    initial_assignment = floor(
        (col("running_total") - 1) * k / col("group_total")
    ).cast("int")
    curves = checkpoint_to_shared_dir(
        by_annual_mean.with_running_total(lit(1)).withColumn(
            "first_group", initial_assignment
        )
    )
    assignment, distance = _settle(curves, col("first_group"), k)
    return curves.select(
        "city",
        "annual_mean",
        assignment.alias("cluster_id"),
        distance.alias("distance"),
    )
