"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a chain of any length converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from starcart.operators.skew import aggregate_for_skew_join
from starcart.workspace import store


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Root nodes themselves are omitted from the result.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("target")
    )
    links = store(oriented_edges.distinct(), "links")
    while not _is_forest_of_stars(links):
        links = store(_small_star(store(_large_star(links), "links")), "links")
    return links.withColumnRenamed("target", "root")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges point from larger to smaller nodes, so local minima have no row."""
    return aggregate_for_skew_join(links, "node", least=F.min("target"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    target_mins = _find_min_neighbours(links).withColumnRenamed("node", "target")
    return (
        links.join(target_mins, "target", "left")
        .select("node", coalesce("least", "target").alias("target"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    neighbours = links.join(_find_min_neighbours(links), "node")
    new_src = when(col("target") == col("least"), col("node")).otherwise(col("target"))
    return neighbours.select(
        new_src.alias("node"), col("least").alias("target")
    ).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one neighbour."""
    multi_parent_nodes = links.groupBy("node").count().filter(col("count") > 1)
    intermediate_nodes = (
        links.select(col("target").alias("node"))
        .distinct()
        .join(links, "node", "left_semi")
    )
    return multi_parent_nodes.count() == 0 and intermediate_nodes.count() == 0
