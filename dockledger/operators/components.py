"""Connected components by star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the graph's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` is a two-column undirected edge list. Roots, including isolated nodes, get no row.
    """
    directed_edges = materialize(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that endpoint's minimum neighbour."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_join(edges, root_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        skew_join(edges, _min_neighbours(edges), ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, downward)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(downward) AND count(*) > 1 AS open")
    )
    return nodes.filter("open").count() == 0
