"""Connected components of a single graph, or of one graph per distinct value of the group columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
)

from aftercast.functions.columns import alias_columns
from aftercast.operators.joins import skew_safe_join
from aftercast.sources.scratch import materialise


def connected_components(
    edges: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Label each ``node`` connected to a different ``peer`` with the smallest node in its component as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star. Each
    iteration is materialised, and high-degree nodes are split like any other skewed join key.
    """
    node = col("node")
    peer = col("peer")
    root = col("root")
    join_keys = [*group_columns, "node"]

    def add_reverse_edges(graph: DataFrame) -> DataFrame:
        edge_pair = array(
            struct(node, peer), struct(*alias_columns(node=peer, peer=node))
        )
        return graph.select(*group_columns, inline(edge_pair))

    def find_local_roots(graph: DataFrame) -> DataFrame:
        return graph.groupBy(*join_keys).agg(F.min(least(node, peer)).alias("root"))

    def link_peers_to_roots(graph: DataFrame, roots: DataFrame) -> DataFrame:
        return (
            skew_safe_join(graph, roots, join_keys)
            .filter(peer != root)
            .select(*group_columns, *alias_columns(node=peer, peer=root))
        )

    def has_converged(graph: DataFrame) -> bool:
        """Check that every component is a star: any node with a smaller neighbour has no other neighbours."""
        is_inner = (bool_or(peer < node) & (count("*") > 1)).alias("is_inner")
        return (
            add_reverse_edges(graph)
            .groupBy(*join_keys)
            .agg(is_inner)
            .filter("is_inner")
            .count()
            == 0
        )

    ordered_endpoints = alias_columns(node=greatest(node, peer), peer=least(node, peer))
    graph = materialise(
        edges.filter(node != peer).select(*group_columns, *ordered_endpoints).distinct()
    )
    while not has_converged(graph):
        symmetric_edges = add_reverse_edges(graph)
        large_star_edges = link_peers_to_roots(
            symmetric_edges.filter(peer > node), find_local_roots(symmetric_edges)
        ).distinct()
        local_roots = find_local_roots(large_star_edges)
        graph = materialise(
            link_peers_to_roots(large_star_edges, local_roots)
            .union(local_roots)
            .distinct()
        )
    return graph.withColumnRenamed("peer", "root").union(
        graph.select(*group_columns, peer, peer.alias("root")).distinct()
    )
