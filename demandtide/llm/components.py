"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtide.llm.lookups import with_group_aggregates
from demandtide.sources.scratch import Materializer


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component. Roots have no row.

    The edge count never grows, and the algorithm converges in O(log^2 n) steps for a component of n nodes.
    To handle skew, a node's neighbours are only processed through aggregations or salted joins.
    """
    edges = materialize(_orient_edges(pairs))
    min_node = F.least(F.min("node"), F.min("root"))
    while not _is_star_forest(edges):
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        neighbours = with_group_aggregates(
            edges.union(edges.select("root", "node")),
            "node",
            materialize,
            least=min_node,
        )
        large_star = neighbours.filter("root > node").selectExpr(
            "root as node", "least as root"
        )
        # Small star: connect each node and its smaller neighbours to their minimum.
        small_star = with_group_aggregates(
            large_star, "node", materialize, least=min_node
        )
        edges = materialize(
            _orient_edges(
                small_star.select("least", F.explode(F.array("node", "root")))
            )
        )
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    return oriented.filter("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("side") == 0) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .count()
        == 0
    )
