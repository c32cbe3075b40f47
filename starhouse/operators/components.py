"""Connected components by iterative graph contraction.

Each node is merged into the lowest-ranked node among itself and its neighbours, and the resulting
graph is contracted again. When nodes are ranked by a new hash on each pass, any graph shrinks by a
constant factor per pass in expectation (Bögeholz et al., "In-database connected component
analysis", 2020). A chain therefore needs a logarithmic number of passes rather than one per edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from starhouse.operators.reshape import build_pair_lookups, symmetrize_pairs
from starhouse.operators.skew import lookup_join, lookup_join_many
from starhouse.scratch import materialize, materialize_counted

# Merging into the lowest id collapses hubs faster than ranking by hash, but can stall on chains.
PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``label``, an arbitrary node of its component."""
    edges, n_edges = materialize_counted(_normalize_edges(edges), "edges")
    merges: list[DataFrame] = []
    while n_edges:
        merges.append(materialize(_select_merge_targets(edges, len(merges)), "merges"))
        contracted = lookup_join_many(
            edges, build_pair_lookups(merges[-1], "node")
        ).select("label_a", "label_b")
        edges, n_edges = materialize_counted(_normalize_edges(contracted), "edges")

    labels = merges.pop() if merges else edges.toDF("node", "label")
    while merges:
        labels = lookup_join(
            merges.pop(), labels.toDF("label", "final"), ["label"], "left"
        )
        labels = materialize(
            labels.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("node_a"), greatest("a", "b").alias("node_b")
    return edges.toDF("a", "b").filter("a != b").select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, pass_idx: int) -> DataFrame:
    candidate = col("option")
    priority = (
        candidate if pass_idx < PASSES_BY_ID else xxhash64(lit(pass_idx), candidate)
    )
    return (
        symmetrize_pairs(edges.toDF("node", "neighbour"), "node", "neighbour")
        .withColumn("option", explode(array("node", "neighbour")))
        .groupBy("node")
        .agg(min_by(candidate, priority).alias("label"))
    )
