"""Top-k, row number and running total operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from starhouse.scratch import materialize
from starhouse.session import get_shuffle_partitions

SortOrder = Sequence[Column | str]


def _validate_limit(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"limit must be at least 1, not {limit}")


def top_k(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with their 1-based rank in a leading ``place`` column."""
    _validate_limit(limit)
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes the row number filter into a window group limit before the shuffle, so each
    task emits at most ``limit`` rows per group regardless of group size. By default this applies
    to limits up to 1,000; use ``add_row_number`` for larger limits.
    """
    _validate_limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def add_running_total(
    df: DataFrame,
    amount: Column,
    order_by: SortOrder,
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the inclusive cumulative sum of ``amount`` within each group.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition
    computes a local running total, offset by the group's total in the preceding partitions.
    Range boundaries are sampled, so the partitioned data is materialized before it is read twice.
    Group columns must not be null.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group, *order_by
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    partition_keys = [*group, "_range"]

    offset_window = Window.partitionBy(*group).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        materialized_df.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(*partition_keys, F.sum("_amount").over(offset_window).alias("_offset"))
        .dropna(subset="_offset")
    )

    running_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Safe to broadcast: at most one group crosses each boundary, so there are fewer offsets than partitions.
    return (
        materialized_df.withColumn(output_col, F.sum(amount).over(running_window))
        .join(broadcast(offsets), partition_keys, "left")
        .select(
            *df.columns,
            (col(output_col) + coalesce("_offset", lit(0))).alias(output_col),
        )
    )


def add_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` with consecutive 1-based row numbers within each group."""
    return add_running_total(df, lit(1), order_by, output_col, group)
