"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from framewise.operators.relational import with_group_aggregates
from framewise.sources.scratch import stage


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], F.min("other").alias("lowest")
    )
    return neighbours.filter("other > node").selectExpr(
        "other AS high", "least(node, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["high"], F.min("low").alias("lowest")
    )
    return smaller_neighbours.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    in_chain = ((F.min("other") < col("node")) & (count("*") > 1)).alias("in_chain")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(in_chain)
        .filter("in_chain")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) rows that map each node to the minimum node in its component.

    ``edge_list`` has two node columns. The minimum node of a component has no row of its own. The
    number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
    )
    edges = stage(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
