"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shrink by a constant
factor in each iteration, and a high-degree node's neighbours are only aggregated to a minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.relations import aggregate_for_skew_join
from meterworks.session import checkpoint_to_shared_dir


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], smallest=F.min("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    root_min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(root_min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        edges.join(_get_min_neighbours(edges), "node")
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (vertex, points)")
        .groupBy("vertex")
        .agg(F.expr("max(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected, two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    edges = checkpoint_to_shared_dir(
        edge_list.select(
            F.greatest(*edge_list.columns).alias("node"),
            F.least(*edge_list.columns).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_shared_dir(_small_star(_large_star(edges)))
    return edges
