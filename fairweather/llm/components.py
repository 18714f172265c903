"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from fairweather.llm.scratch import materialize
from fairweather.operators.joins import lookup


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup(
        edges.withColumnRenamed("low", "node"), min_neighbours, ["node"], "left"
    )
    return joined.select("high", coalesce("lowest", "node").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), count_if(col("end") == "high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("all") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's minimum node.

    The minimum node itself gets no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    Even a path graph converges in a logarithmic number of iterations, and no step collects an adjacency list.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    oriented_edges = materialize(oriented_edges.filter(col("high") != col("low")))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.toDF("node", "component")
