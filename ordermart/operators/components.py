"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's smallest node, `parent`.

    These root nodes have no row of their own. Uses the alternating large-star and small-star
    algorithm (Kiveris et al., 2014), whose iteration count is logarithmic in the path length.
    """
    edges = materialize(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return edges.where("node != parent").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = edges.join(min_neighbours, "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    return _canonicalize_edges(
        edges.join(min_neighbours, "node")
        .select("parent", "lowest")
        .union(min_neighbours)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    has_extra_edges = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
