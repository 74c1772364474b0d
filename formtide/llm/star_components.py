"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each edge is stored as a ``node`` and a smaller ``peer``. Both steps redirect edges to the minimum
node of a neighbourhood without increasing the edge count. Each component converges to a star rooted
at its minimum node, in a number of rounds logarithmic in its size. Neighbourhoods are never
collected: the minimum is aggregated and joined back to the edges with a salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from formtide.operators.skew import salted_join
from formtide.workspace import leaves_one_stage, materialize, replace_stage


@leaves_one_stage
def star_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the minimum reachable node.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are
    ignored.
    """
    endpoints = greatest("node", "peer").alias("node"), least("node", "peer").alias(
        "peer"
    )
    edges = materialize(edges.where(col("node") != col("peer")).select(*endpoints))
    non_root_nodes = materialize(_find_non_root_nodes(edges))
    while not non_root_nodes.where(col("least") != col("greatest")).isEmpty():
        edges = replace_stage(edges, large_star(edges, non_root_nodes))
        edges = replace_stage(edges, small_star(edges))
        non_root_nodes = replace_stage(non_root_nodes, _find_non_root_nodes(edges))
    return non_root_nodes.select("node", col("least").alias("component"))


def large_star(edges: DataFrame, followers: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = followers.select(col("node").alias("peer"), "least")
    joined = salted_join(edges, min_neighbours, "peer", identity="node", how="left")
    return joined.select("node", coalesce("least", "peer").alias("peer")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("least"))
    joined = salted_join(edges, min_neighbours, "node", identity="peer")
    source = when(col("peer") == col("least"), col("node")).otherwise(col("peer"))
    return joined.select(source.alias("node"), col("least").alias("peer")).distinct()


def _find_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Return the ``least`` and ``greatest`` neighbour of each ``node`` with a smaller neighbour.

    The components have converged to stars once the two are equal in every row.
    """
    reversed_edge = struct(col("peer").alias("node"), col("node").alias("peer"))
    symmetric_edges = edges.select(inline(array(struct("node", "peer"), reversed_edge)))
    aggs = F.min("peer").alias("least"), F.max("peer").alias("greatest")
    return symmetric_edges.groupBy("node").agg(*aggs).where(col("least") < col("node"))
