"""Key-based deduplication, upserts and insert-only merges.

Deduplication uses an aggregation rather than a window function. Partial aggregation collapses
duplicates within each task before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct

from starhouse.operators.skew import can_broadcast


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, including nulls. ``order`` must be unique within a key."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, including nulls. ``order`` must be unique within a key."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return ``target`` with the latest ``batch`` row for each key upserted into it."""
    latest = last_per_key(batch, keys, order).select(*target.columns)
    return target.join(latest, list(keys), "left_anti").unionByName(latest)


def find_new_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``batch`` that are not in ``target``."""
    return anti_join(batch.select(*keys).distinct(), target, keys)


def get_rows_to_insert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest ``batch`` row for each key that is not already in ``target``."""
    return anti_join(first_per_key(batch, keys, order), target, keys)


def anti_join(rows: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``target``.

    Implemented as a left outer join and a filter, because the optimizer pushes a native anti join
    below an aggregation, where it would send every row of a hot key to the same task.
    """
    target_keys = target.select(*keys, lit(True).alias("_present"))
    source_keys = rows.select(*keys)
    # A left join cannot broadcast its left side, but a broadcast semi join on the source keys can
    # prefilter a large target without shuffling it.
    if not can_broadcast(target_keys) and can_broadcast(source_keys):
        target_keys = target_keys.join(source_keys, list(keys), "left_semi")
    return (
        rows.join(target_keys, list(keys), "left")
        .filter(isnull("_present"))
        .select(*rows.columns)
    )
