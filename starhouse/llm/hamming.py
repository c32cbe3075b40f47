"""Link 64-bit fingerprints within a Hamming distance, using deletion-variant signatures.

If two fingerprints differ in at most ``k`` bits and are split into ``k // 2 + 1`` segments, one
segment differs in at most one bit. Each distinct segment value is indexed once per bit, with that
bit as a wildcard, and an equi-join on these variants finds the values at distance one. A variant
matches at most two values, so the join has no hot keys.

Fingerprints that share a value, or a joined pair of values, form a *cell*: a bucket of candidates
that are verified pairwise. An oversized cell is split recursively on the bits outside its segment,
which preserves every link and bounds the work per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starhouse.operators.reshape import union_all
from starhouse.operators.skew import shuffle_lookup_join
from starhouse.scratch import materialize, materialize_observed

FINGERPRINT_BITS = 64
CELL_SIZE = 1_024

_SEGMENT_KEYS = ["cell", "segment", "value"]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within the distance.

    The input must be a single column of distinct longs. Each cell yields fewer edges than members.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    n_segments = max_distance // 2 + 1
    pending = fingerprints.toDF("fingerprint").select(
        lit(0).cast("long").alias("cell"),
        "fingerprint",
        col("fingerprint").alias("rest"),
    )
    remaining_bits = FINGERPRINT_BITS
    candidate_dfs = []
    while remaining_bits >= n_segments:
        width = remaining_bits // n_segments
        segments = _explode_segments(pending, n_segments, width)
        cells, metrics = materialize_observed(
            _cells(segments, width), "cells", most=F.max("size")
        )
        members = shuffle_lookup_join(segments, cells, _SEGMENT_KEYS).select(
            col("next_cell").alias("cell"), "fingerprint", "rest", "size"
        )
        if (metrics["most"] or 0) <= cell_size:
            return _verify_candidates(
                union_all([*candidate_dfs, members]), max_distance
            )
        members = materialize(members, "members")
        candidate_dfs.append(members.filter(col("size") <= cell_size))
        pending = members.filter(col("size") > cell_size)
        remaining_bits = remaining_bits - width
    # So few bits can still differ that the remaining cells are also small.
    return _verify_candidates(union_all([*candidate_dfs, pending]), max_distance)


def _explode_segments(members: DataFrame, n_segments: int, width: int) -> DataFrame:
    """Explode ``rest`` into one row per segment ``value``, with the other bits as the new ``rest``."""

    def extract_bits(start: int, end: int) -> Column:
        if start == end:
            return lit(0).cast("long")
        return shiftrightunsigned(
            shiftleft("rest", FINGERPRINT_BITS - end), FINGERPRINT_BITS - end + start
        )

    def build_segment(index: int) -> Column:
        start, end = index * width, (index + 1) * width
        rest = shiftleft(extract_bits(end, FINGERPRINT_BITS), start).bitwiseOR(
            extract_bits(0, start)
        )
        value = extract_bits(start, end)
        return struct(
            lit(index).alias("segment"), value.alias("value"), rest.alias("rest")
        )

    segments = array(*map(build_segment, range(n_segments)))
    return members.select("cell", "fingerprint", inline(segments))


def _cells(segments: DataFrame, width: int) -> DataFrame:
    """Map each segment value to every ``next_cell`` it belongs to, along with that cell's ``size``."""
    value_counts = segments.groupBy(*_SEGMENT_KEYS).agg(count("*").alias("size"))
    exact_cells = value_counts.filter("size > 1").withColumn(
        "next_cell", xxhash64(*_SEGMENT_KEYS)
    )

    join_keys = ["cell", "segment", "wildcard", "variant"]
    variants = value_counts.withColumn(
        "wildcard", explode(sequence(lit(0), lit(width - 1)))
    )
    variants = variants.withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    bit_unset = variants.filter("value = variant").select(
        *join_keys, col("size").alias("zeros")
    )
    bit_set = variants.filter("value != variant").select(
        *join_keys, col("size").alias("ones")
    )
    # Force a sort-merge join: size estimates ignore exploded rows, so Spark would broadcast all variants.
    neighbour_cells = bit_unset.join(bit_set.hint("merge"), join_keys).select(
        "cell",
        "segment",
        explode(array("variant", expr("variant | shiftleft(1L, wildcard)"))).alias(
            "value"
        ),
        (col("zeros") + col("ones")).alias("size"),
        xxhash64(*join_keys).alias("next_cell"),
    )
    return exact_cells.unionByName(neighbour_cells)


def _verify_candidates(members: DataFrame, max_distance: int) -> DataFrame:
    cells = members.groupBy("cell").agg(collect_list("fingerprint").alias("members"))
    find_edges = partial(_find_edges_within_cells, max_distance=max_distance)
    # A rerun task may pick different edges for the same cells. Materialize so attempts never mix.
    return materialize(
        cells.select("members").mapInArrow(find_edges, "a bigint, b bigint"), "links"
    )


def _find_edges_within_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing all pairs in each cell, one index offset at a time."""
    for batch in batches:
        cells = batch.column(0)
        members = cells.flatten().to_numpy()
        sizes = cells.value_lengths().to_numpy()
        cell_ends = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < cell_ends[left]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            matched = left[np.bitwise_count(diff_bits) <= max_distance]
            _union_sets(roots, node_ids[matched], node_ids[matched + offset])
        has_parent = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each node pair in place, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
