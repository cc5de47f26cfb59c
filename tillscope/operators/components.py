"""Connected components using alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
passes grows with the logarithm of a component's size rather than with its diameter, and the number
of edges never increases.
"""

from pyspark.sql import DataFrame

from tillscope.operators.frames import aggregate
from tillscope.operators.joins import lookup_join, with_group_totals
from tillscope.workspace import checkpoint, pass_tables


def find_connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its component (`root`).

    Root nodes, and therefore all isolated nodes, are omitted from the result.
    """
    without_self_loops = undirected_edges.toDF("a", "b").filter("a != b")
    directed_edges = without_self_loops.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    with pass_tables(undirected_edges.sparkSession, "components") as save:
        edges = save(directed_edges.distinct())
        while not _is_star_forest(edges):
            edges = save(_small_star(save(_large_star(edges))))
        return checkpoint(edges)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_min_neighbour = with_group_totals(edges, ["node"], lowest="min(root)")
    return with_min_neighbour.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, downward)"
    )
    nodes = aggregate(endpoints, ["node"], tangled="bool_or(downward) AND count(*) > 1")
    return nodes.filter("tangled").isEmpty()
