"""Helpers for unioning DataFrames and reshaping pairwise data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Apply ``union_all``, adding a leading ``label_col`` column with each input's keyword name."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to identify one side of a pair."""
    return df.toDF(*(f"{col_name}{suffix}" for col_name in df.columns))


def build_pair_lookups(
    lookup_df: DataFrame, key: str
) -> list[tuple[DataFrame, list[str]]]:
    """Build the ``_a`` and ``_b`` lookup tables and their join keys for ``lookup_join_many``."""
    return [
        (suffix_columns(lookup_df, suffix), [f"{key}{suffix}"])
        for suffix in ("_a", "_b")
    ]


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row and a copy with the two columns swapped, avoiding a union's second scan."""
    swapped = struct(col(right_col).alias(left_col), col(left_col).alias(right_col))
    other_cols = [
        col_name for col_name in pairs.columns if col_name not in (left_col, right_col)
    ]
    return pairs.select(
        inline(array(struct(left_col, right_col), swapped)), *other_cols
    )
