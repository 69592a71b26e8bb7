"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step is a grouped minimum and a join, so no task collects a node's adjacency list. A path of
length n converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tillbook.operators.joins import aggregate_for_join
from tillbook.workspace import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = edge_list.columns
    oriented = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(oriented.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_run_small_star(_run_large_star(edges)))
    return edges.union(edges.select("root", "root").distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_join(edges, ["node"], F.min("root").alias("lowest"))


def _run_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter("points_down AND degree > 1").isEmpty()
