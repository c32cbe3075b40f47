"""Exact set similarity self-join using Jaccard similarity.

Implements prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). With tokens sorted by ascending frequency, two similar sets must
share a token in their prefixes. Frequent tokens sort last and so do not generate candidate pairs,
whereas MinHash buckets built from them would grow with the number of sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from starhouse.operators.ranking import add_row_number
from starhouse.operators.reshape import suffix_columns
from starhouse.operators.skew import lookup_join, lookup_join_many, many_to_many_join
from starhouse.scratch import materialize

# The 64-bit words of a set's bitmap signature, in which each token sets one bit.
_SIGNATURE_COLUMNS = [f"word{i}" for i in range(8)]


def find_jaccard_pairs(
    set_tokens: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``set_tokens`` must contain distinct (set id, token) rows. Returns each pair
    (``id_a`` < ``id_b``) with its ``common`` token count and ``jaccard`` similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    set_tokens = set_tokens.toDF("id", "token")
    sets = set_tokens.groupBy("id").agg(count("*").alias("size"), *_bitmap_signature())
    sets = materialize(sets.filter(col("size") >= min_size), "sets")
    frequencies = set_tokens.groupBy("token").agg(count("*").alias("frequency"))
    eligible_tokens = lookup_join_many(
        set_tokens, [(sets.select("id"), ["id"]), (frequencies, ["token"])]
    )
    ranked_tokens = lookup_join(
        add_row_number(eligible_tokens, ["frequency", "token"], "at", group=["id"]),
        sets,
        ["id"],
    )

    # Use integer arithmetic so that rounding never drops a pair exactly at the threshold.
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    size = col("size")
    size_a = col("size_a")
    size_b = col("size_b")
    ranked_tokens = ranked_tokens.withColumn("rest", size - col("at") + 1).drop(
        "at", "frequency"
    )
    prefixes = materialize(
        ranked_tokens.filter(col("rest") * denominator >= size * numerator), "prefixes"
    )
    index_prefixes = suffix_columns(
        prefixes.filter(meets_threshold(col("rest"), size, size)), "_a"
    )
    probe_prefixes = suffix_columns(prefixes, "_b")
    # The Hamming distance between signatures is a lower bound on the symmetric difference size.
    hamming_distance = sum(
        expr(f"bit_count({word}_a ^ {word}_b)") for word in _SIGNATURE_COLUMNS
    )
    candidates = (
        many_to_many_join(
            probe_prefixes.withColumnRenamed("token_b", "token_a"),
            index_prefixes,
            ["token_a"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(meets_threshold(least("rest_a", "rest_b"), size_a, size_b))
        .filter(
            meets_threshold(size_a + size_b - hamming_distance, 2 * size_a, 2 * size_b)
        )
        .select("id_a", "id_b", "size_a", "size_b")
        .distinct()
    )

    smaller_set_tokens = lookup_join(
        set_tokens.toDF("id_a", "token"),
        materialize(candidates, "candidates"),
        ["id_a"],
    )
    return (
        smaller_set_tokens.join(set_tokens.toDF("id_b", "token"), ["id_b", "token"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("common"))
        .filter(meets_threshold(col("common"), size_a, size_b))
        .select(
            least("id_a", "id_b").alias("id_a"),
            greatest("id_a", "id_b").alias("id_b"),
            "common",
            (col("common") / (size_a + size_b - col("common"))).alias("jaccard"),
        )
    )


def _bitmap_signature() -> list[Column]:
    word_index = pmod(xxhash64("token"), lit(len(_SIGNATURE_COLUMNS)))
    bit_mask = expr("shiftleft(1L, pmod(hash(token), 64))")
    return [
        bit_or(when(word_index == i, bit_mask).otherwise(0)).alias(col_name)
        for i, col_name in enumerate(_SIGNATURE_COLUMNS)
    ]
