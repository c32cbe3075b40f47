"""Skew-aware joins and aggregations.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and nothing downstream relies on the join's partitioning. The most common join here, joining rows
to their own aggregate, meets neither condition, so hot keys are detected and salted explicitly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Maximum number of keys that can be broadcast safely, at 24 bytes per key.
MAX_BROADCAST_KEYS = 1_000_000

# Sorts and aggregations hold a task's rows in memory, so the task count scales with input size.
ROWS_PER_TASK = 500_000

# Keys are counted per hash bucket, so skew detection shuffles a histogram instead of every key.
_N_HASH_BUCKETS = 65_536
_SHARES_PER_PARTITION = 2
_MAX_SHARES = 4_096
# Salts hash to arbitrary partitions, so each share of the load needs several to balance them.
_SALTS_PER_SHARE = 4
_HASH_STABLE_TYPES = {"int", "bigint", "float", "date", "string"}


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_N_HASH_BUCKETS))


def _collect_load_histogram(
    rows: DataFrame, keys: Sequence[str], cost_col: str | None = None
) -> dict[str, list]:
    load = (F.sum(cost_col) if cost_col else F.count("*")).alias("count")
    return (
        rows.groupBy(_hash_bucket(keys).alias("bucket")).agg(load).toArrow().to_pydict()
    )


@dataclass(frozen=True)
class SaltingPlan:
    """Salt counts for a table's hot keys. Key types must match on both sides of the join."""

    keys: Sequence[str]
    buckets_by_ways: dict[int, list[int]]

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], cost_col: str | None = None
    ) -> SaltingPlan:
        """Build a plan by detecting up to 4,096 skewed buckets by row count or ``cost_col``."""
        return cls.of(
            keys,
            _collect_load_histogram(rows, keys, cost_col),
            get_shuffle_partitions(rows.sparkSession),
        )

    @classmethod
    def of(
        cls, keys: Sequence[str], histogram: dict[str, list], num_partitions: int
    ) -> SaltingPlan:
        """Build a plan that balances the load in ``histogram`` across ``num_partitions``."""
        num_shares = min(_SHARES_PER_PARTITION * num_partitions, _MAX_SHARES)
        skew_threshold = max(sum(histogram["count"]) / num_shares, 1)
        buckets_by_salt_count = defaultdict(list)
        for bucket, count in zip(histogram["bucket"], histogram["count"]):
            if count > skew_threshold:
                salt_count = 2 ** math.ceil(
                    math.log2(_SALTS_PER_SHARE * count / skew_threshold)
                )
                buckets_by_salt_count[salt_count].append(bucket)
        return cls(keys, dict(buckets_by_salt_count))

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key needs salting."""
        return bool(self.buckets_by_ways)

    @property
    def join_keys(self) -> list[str]:
        """The columns used to join the outputs of ``spread`` and ``replicate``."""
        return [*self.keys, SALT_COLUMN] if self.has_hot_keys else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys and any keys that share their hash buckets."""
        return self._ways() > 1

    def spread(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Salt each row with a hash of its keys and the ``by`` columns (all columns by default).

        Salts must be deterministic across task retries, or rows could be lost or duplicated. Types
        that may vary between attempts, such as summed doubles or collected lists, are excluded.
        """
        if not self.has_hot_keys:
            return rows
        salt_input_df = rows.select(*by) if by else rows
        stable_cols = [
            col_name
            for col_name, dtype in salt_input_df.dtypes
            if dtype in _HASH_STABLE_TYPES
        ]
        return rows.withColumn(
            SALT_COLUMN, pmod(F.hash(*self.keys, *stable_cols), self._ways())
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self.has_hot_keys:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._ways() - 1))
        )

    def _ways(self) -> Column:
        bucket = _hash_bucket(self.keys)
        cases = [
            when(bucket.isin(buckets), salt_count)
            for salt_count, buckets in self.buckets_by_ways.items()
        ]
        return coalesce(*cases, lit(1))


def treat_hot_keys_apart(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to non-skewed keys and ``hot`` to hot keys, then union the results.

    The two transforms must be logically equivalent. If the input is too large for one task,
    non-skewed rows are repartitioned by key, with the partition count scaled to the row count, so
    grouping them needs no further shuffle. Hot-key rows are not repartitioned. ``hot`` defaults to
    ``ordinary``, which should then start with an aggregation. If ``rows`` is expensive to compute,
    pass a DataFrame with a similar key distribution as ``like`` to measure skew on it instead.
    """
    histogram = _collect_load_histogram(rows if like is None else like, keys)
    min_partitions = math.ceil(sum(histogram["count"]) / ROWS_PER_TASK)
    num_partitions = max(min_partitions, get_shuffle_partitions(rows.sparkSession))
    salting_plan = SaltingPlan.of(keys, histogram, num_partitions)
    non_skewed_df = rows.filter(~salting_plan.is_hot())
    result = ordinary(
        non_skewed_df.repartition(num_partitions, *keys)
        if min_partitions > 1
        else non_skewed_df
    )
    if not salting_plan.has_hot_keys:
        return result
    return result.unionByName((hot or ordinary)(rows.filter(salting_plan.is_hot())))


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Compute ``agg_exprs`` per key, scaling the partition count to the number of rows."""
    return treat_hot_keys_apart(
        rows, keys, lambda df: df.groupBy(*keys).agg(*agg_exprs)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    A lookup table within the broadcast threshold is left for Spark to broadcast. A larger one uses
    a shuffle join with salted hot keys, which costs an extra pass over the keys of ``rows``.
    Identical rows get the same salt, so aggregate duplicates first. ``how`` must not be a right or
    full join.
    """
    return lookup_join_many(rows, [(lookup_df, keys)], how)


def lookup_join_many(
    rows: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Chain several lookup joins, measuring skew only on ``rows`` so that no join runs twice."""
    joined_df = rows
    for lookup_df, keys in lookups:
        if can_broadcast(lookup_df):
            joined_df = joined_df.join(lookup_df, list(keys), how)
        else:
            salted_df, replicated_df, join_keys = _salt_hot_keys(
                rows, joined_df, lookup_df, keys
            )
            joined_df = salted_df.join(replicated_df, join_keys, how).drop(SALT_COLUMN)
    return joined_df


def shuffle_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` as a sort-merge join, so that neither side is broadcast.

    Spark's estimate uses a table's compressed size, but the broadcast built on the driver can be
    many times larger.
    """
    salted_df, replicated_df, join_keys = _salt_hot_keys(rows, rows, lookup_df, keys)
    return salted_df.join(replicated_df.hint("merge"), join_keys).drop(SALT_COLUMN)


def _salt_hot_keys(
    reference_df: DataFrame, rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the keys that are hot in ``reference_df``, returning both sides and the join keys."""
    # Cast to a common type: equal values of different types would hash to different salts.
    common_types = reference_df.select(*keys).union(lookup_df.select(*keys)).dtypes
    key_casts = {
        col_name: col(col_name).cast(dtype) for col_name, dtype in common_types
    }
    salting_plan = SaltingPlan.measure(reference_df.withColumns(key_casts), keys)
    salted_df = salting_plan.spread(
        rows.withColumns(key_casts), by=reference_df.columns
    )
    return (
        salted_df,
        salting_plan.replicate(lookup_df.withColumns(key_casts)),
        salting_plan.join_keys,
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a skew-aware many-to-many inner join. Key types must match on both sides.

    A key's cost is the product of its row counts on each side, so it can be hot even with a small
    share of the input. Keys are salted by that cost. The partition count is fixed because AQE
    would otherwise coalesce small inputs into one partition.
    """
    tagged_keys = left.select(*keys, lit(1).alias("_left")).union(
        right.select(*keys, lit(0))
    )
    left_count = F.sum("_left").cast("double")
    key_costs = tagged_keys.groupBy(*keys).agg(
        ((left_count + 1) * (F.count("*") - left_count + 1)).alias("work")
    )
    salting_plan = SaltingPlan.measure(key_costs, keys, "work")
    partitioning = get_shuffle_partitions(left.sparkSession), *salting_plan.join_keys
    replicated_df = (
        salting_plan.replicate(right).repartition(*partitioning).hint("merge")
    )
    return (
        salting_plan.spread(left)
        .repartition(*partitioning)
        .join(replicated_df, salting_plan.join_keys)
        .drop(SALT_COLUMN)
    )
