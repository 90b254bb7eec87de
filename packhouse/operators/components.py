"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.joins import shuffle_lookup_join
from packhouse.sources.scratch import Workspace


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Rewire ``edges`` (``high`` > ``low``) until each component is a star centred on its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Each iteration roughly halves path lengths and never increases the edge count. Neighbours are
    aggregated with ``min``, so no task holds all edges of a high-degree node. The result is stored in ``workspace``.
    """
    edges = workspace.keep(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.keep(_small_star(_large_star(edges)))
        workspace.release(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    joined = shuffle_lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = shuffle_lookup_join(edges, _min_neighbours(edges), "high", "inner")
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).count() == 0
