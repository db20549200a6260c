"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.workspace import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edge_list`` has the columns ``a`` and ``b``. Roots do not get a row of their own.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a long chain converges
    in a logarithmic number of iterations. Each step is a min aggregation and a join, so a node's
    neighbours are never collected in one task.
    """
    edges = edge_list.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = stored(edges.distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect the larger neighbours of every node to that node's smallest neighbour."""
    min_neighbours = _smallest_neighbour(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect every node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _smallest_neighbour(edges), ["node"])
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, points)")
    flagged = endpoints.groupBy("name").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return flagged.filter("tangled").isEmpty()
