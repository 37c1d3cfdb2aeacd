"""Connected components of a graph represented as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode

from axlewatch.functions.rows import aggregate_for_skewed_join
from axlewatch.sources.scratch import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by its minimum node ID; that node itself has no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration shortens every path by a fraction of its length,
    so the number of iterations is logarithmic in the path length.
    """
    graph = checkpoint_dataframe(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = checkpoint_dataframe(_small_star(_large_star(graph)))
    return graph.selectExpr("high AS node", "low AS component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Map each node (``node_col``) that has smaller neighbours to the smallest (``lowest``)."""
    return aggregate_for_skewed_join(edges, ["high"], F.min("low")).toDF(
        node_col, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    minima = _min_neighbours(edges, "low")
    return edges.join(minima, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(_min_neighbours(edges, "high"), "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return degrees.filter("hangs = 1 AND links > 1").isEmpty()
