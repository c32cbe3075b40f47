"""Compute the k-core of the user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, zeroifnull

from starhouse.functions.ratings import MIN_VOTES, is_vote
from starhouse.operators.skew import MAX_BROADCAST_KEYS, lookup_join, lookup_join_many
from starhouse.scratch import materialize_counted, materialize_observed

_NODE_KEYS = ["node_type", "node_id"]


def compute_k_core(facts: DataFrame, min_links: int = MIN_VOTES) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_links``.

    Each iteration prunes the nodes below the threshold and decrements only their neighbours'
    degrees. The edge table is rewritten whenever half is pruned, making later iterations cheaper.
    """
    user_movies = facts.filter(is_vote()).select("user_id", "movie_id").distinct()
    edges, n_stored_edges = materialize_counted(user_movies, "links")
    degree = count("*")
    nodes = (
        _to_bidirectional_edges(edges)
        .groupBy(*_NODE_KEYS)
        .agg(degree.alias("core_links"), degree.alias("all_links"))
    )
    should_prune = col("core_links") < min_links
    while True:
        nodes, metrics = materialize_observed(
            nodes, "core", leaving=count_if(should_prune), links=F.sum("core_links") / 2
        )
        if not metrics["leaving"]:
            return nodes
        if metrics["links"] <= n_stored_edges / 2:
            edges, n_stored_edges = materialize_counted(
                _filter_edges_by_nodes(edges, nodes), "links"
            )

        frontier = nodes.filter(should_prune).select(*_NODE_KEYS)
        if metrics["leaving"] <= MAX_BROADCAST_KEYS:
            pruned_edges = _to_bidirectional_edges(edges).join(
                broadcast(frontier), _NODE_KEYS
            )
        else:
            pruned_edges = lookup_join(
                _to_bidirectional_edges(edges), frontier, _NODE_KEYS
            )
        degree_decrements = (
            pruned_edges.groupBy("other_type", "other_id")
            .count()
            .toDF(*_NODE_KEYS, "lost")
        )
        nodes = (
            nodes.filter(~should_prune)
            .join(degree_decrements, _NODE_KEYS, "left")
            .withColumn("core_links", col("core_links") - zeroifnull("lost"))
            .drop("lost")
        )


def _to_bidirectional_edges(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions."""
    return links.selectExpr(
        """stack(2, 'user', user_id, 'movie', movie_id, 'movie', movie_id, 'user', user_id)
           AS (node_type, node_id, other_type, other_id)"""
    )


def _filter_edges_by_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    def build_lookup(node_type: str) -> tuple[DataFrame, list[str]]:
        key = f"{node_type}_id"
        return nodes.filter(col("node_type") == node_type).select(
            col("node_id").alias(key)
        ), [key]

    return lookup_join_many(
        links, [build_lookup("user"), build_lookup("movie")], "left_semi"
    )
