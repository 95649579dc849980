"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so no task has to collect a node's full
adjacency list. Chains of any length converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame

from tillroll.operators.frames import aggregate
from tillroll.operators.joins import lookup_join
from tillroll.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for a two-column edge list.

    The smallest node of each component is omitted from the ``node`` column.
    """
    pairs = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(pairs.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(endpoints, ["node"], is_open="any(is_high) AND count(*) > 1")
    return not nodes.where("is_open").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = lookup_join(edges, min_neighbours, ["low"], spread_by=["high"])
    return materialize(joined.selectExpr("high", "coalesce(lowest, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)")
    joined = lookup_join(edges, min_neighbours, ["high"], spread_by=["low"]).where(
        "low > lowest"
    )
    return joined.select("low", "lowest").union(min_neighbours).toDF("high", "low")
