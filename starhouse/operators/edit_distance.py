"""An exact self-join of texts at edit distance 1, in time linear in the text length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    overlay,
    posexplode,
    split,
    xxhash64,
)

from starhouse.operators.reshape import build_pair_lookups
from starhouse.operators.skew import lookup_join_many, many_to_many_join
from starhouse.scratch import materialize
from starhouse.session import get_shuffle_partitions


def find_one_edit_pairs(df: DataFrame, key: str, text: str) -> DataFrame:
    """Find row pairs whose texts differ by one code point insertion, deletion or substitution.

    Keys and texts must be unique, and texts must be non-empty. The result has all columns of both
    rows, suffixed ``_a`` for the lower key and ``_b`` for the higher.

    Rows are joined on deletion hashes, so the joins produce matches directly rather than blocks of
    candidates. The texts are still compared to rule out hash collisions.
    """
    hashes = materialize(
        _compute_deletion_hashes(df.select(key, text).toDF("id", "text")),
        "fingerprints",
    )
    variants = hashes.select("id", "at", "shortened")
    full_hashes = hashes.filter("at = 1").select("id", col("whole").alias("shortened"))
    substitutions = many_to_many_join(
        variants, variants.withColumnRenamed("id", "other"), ["shortened", "at"]
    )
    substitutions = substitutions.filter("id < other")
    deletions = variants.join(full_hashes.withColumnRenamed("id", "other"), "shortened")

    pair_exprs = [
        f"least(id, other) AS {key}_a",
        f"greatest(id, other) AS {key}_b",
        "at",
    ]
    matches = substitutions.selectExpr(*pair_exprs).union(
        deletions.selectExpr(*pair_exprs)
    )
    pairs = matches.groupBy(f"{key}_a", f"{key}_b").agg(F.min("at").alias("at"))
    pairs = lookup_join_many(materialize(pairs, "matches"), build_pair_lookups(df, key))

    def drop_char(text_col: Column) -> Column:
        return overlay(text_col, lit(""), "at", lit(1))

    a, b = col(f"{text}_a"), col(f"{text}_b")
    return pairs.filter(
        (a != b)
        & ((drop_char(a) == drop_char(b)) | (drop_char(a) == b) | (a == drop_char(b)))
    ).drop("at")


def _compute_deletion_hashes(df: DataFrame) -> DataFrame:
    """Hash each full text (``whole``) and each of its single-character deletions (``shortened``).

    A text's hash is the XOR of the hashes of its (position, character) pairs. Deleting a character
    removes its term and shifts all later characters one position to the left.
    """
    char_hashes = (
        df.repartition(get_shuffle_partitions(df.sparkSession), "id")
        .select("id", posexplode(split("text", "")).alias("before", "character"))
        .select(
            "id",
            (col("before") + 1).alias("at"),
            xxhash64(col("before") + 1, "character").alias("in_place"),
            xxhash64("before", "character").alias("moved"),
        )
    )
    window = Window.partitionBy("id").orderBy("at")
    prefix_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return char_hashes.withColumns(
        {
            "whole": bit_xor("in_place").over(full_window),
            "head": bit_xor("in_place").over(prefix_window),
            "whole_moved": bit_xor("moved").over(full_window),
            "head_moved": bit_xor("moved").over(prefix_window),
        }
    ).selectExpr(
        "id",
        "at",
        "whole",
        "(head ^ in_place) ^ (whole_moved ^ head_moved) AS shortened",
    )
