"""Column expressions for distances between a vector column and a small set of centroids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    lit,
    struct,
    transform,
    zip_with,
)

Centroids = Sequence[Sequence[float]]


def mean_vector(vector: Column, size: int) -> Column:
    """Aggregate vectors of length ``size`` into their element-wise mean, ignoring nulls."""
    return array(*(avg(vector[index]) for index in range(size)))


def squared_distances(vector: Column, centroids: Centroids) -> Column:
    """Return an array of squared Euclidean distances to ``centroids``, ignoring null elements of ``vector``."""

    def squared_distance(centroid: Column) -> Column:
        diffs = zip_with(vector, centroid, lambda x, y: coalesce(x - y, lit(0.0)))
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(lit([list(centroid) for centroid in centroids]), squared_distance)


def nearest_centroid_index(distances: Column) -> Column:
    """Return the zero-based index of the smallest distance, breaking ties by lowest index."""
    indexed = transform(
        distances,
        lambda distance, index: struct(distance.alias("gap"), index.alias("place")),
    )
    return array_min(indexed)["place"]
