"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillcast.sources.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable node ID.

    Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are ignored.
    Converges in O(log^2 n) iterations for n nodes. Each iteration is materialized to truncate lineage.
    Adjacency lists are never collected: minima are aggregated, and high-degree nodes are split in the joins.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        minima, has_converged = _neighbourhood_minima(edges)
        if has_converged:
            return minima
        edges = _small_star(_large_star(edges, minima))


def _neighbourhood_minima(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum ID among each node and its neighbours, and whether the graph has converged to stars."""
    endpoints = F.explode(F.create_map("high", "low", "low", "high")).alias(
        "node", "neighbour"
    )
    bounds = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    metrics = Observation()
    unconverged = F.count_if(
        (F.col("least") < F.col("node")) & (F.col("least") != F.col("most"))
    )
    minima = bounds.observe(metrics, unconverged.alias("inner")).select(
        "node", F.least("node", "least").alias("component")
    )
    return materialize(minima, "star-minima"), not metrics.get["inner"]


def _large_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    return edges.join(minima, F.col("low") == F.col("node")).select(
        "high", F.col("component").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")), "star-minima"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    star_edges = edges.join(minima, "high").select(
        new_high.alias("high"), F.col("least").alias("low")
    )
    return materialize(star_edges.distinct(), "star-edges")
