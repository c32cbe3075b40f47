"""The fact table, partitioned by month for date filters and sorted by movie for movie lookups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from starhouse.functions.dates import parse_date, epoch_to_date, month_key
from starhouse.operators.merge import get_rows_to_insert
from starhouse.operators.skew import MAX_BROADCAST_KEYS
from starhouse.schemas import FACT_KEY, FACT_RATING_SCHEMA
from starhouse.session import get_shuffle_partitions
from starhouse.sources import files
from starhouse.sources.parquet import (
    conform_to_schema,
    counted,
    create_empty_df,
    read_parquet,
    write_table,
)
from starhouse.sources.safety import SafetyCopies
from starhouse.warehouse.journal import ChangeJournal

MONTH_COLUMN = "rating_month"

# Partition for rows whose date and timestamp fall in different months. Every pruned read includes
# it, so pruning by date or by key stays correct even if an earlier load wrote incorrect dates.
MISDATED_PARTITION = 0

# Lower bound on the target rows per file when an append splits a month across tasks.
MIN_ROWS_PER_FILE = 50_000

_SCHEMA = f"{FACT_RATING_SCHEMA}, {MONTH_COLUMN} int"


def partition_month() -> Column:
    """Return a fact's partition value: its month, or ``MISDATED_PARTITION``."""
    date_month = month_key("rating_date")
    return when(date_month == month_key(epoch_to_date()), date_month).otherwise(
        MISDATED_PARTITION
    )


def month_partition_filter(months: Iterable[int]) -> Column:
    """Build a ``scan`` filter for the given months (e.g. 199701) plus the misdated partition."""
    return col(MONTH_COLUMN).isin(MISDATED_PARTITION, *months)


def prune_facts_for_batch(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter any facts DataFrame like ``FactTable.rows_near``. The input is still fully scanned."""
    month = coalesce(month_key(epoch_to_date()), lit(MISDATED_PARTITION))
    return _prune_for_batch(
        facts.withColumn(MONTH_COLUMN, month),
        batch,
        _PartitionStats.of(batch).month_sizes,
    )


class FactTable:
    """The ``fact_rating`` table stored at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.journal = ChangeJournal(spark, f"{path}_changes")
        self._copies = SafetyCopies(spark, f"{path}_rewrites", _SCHEMA)

    def create(self) -> None:
        """Create the table if it does not exist."""
        if not files.exists(self.spark, self.path):
            write_table(
                create_empty_df(self.spark, FACT_RATING_SCHEMA),
                f"{self.path}/{MONTH_COLUMN}={MISDATED_PARTITION}",
            )

    def scan(self) -> DataFrame:
        """Read all facts with the partition column, using backups for rows a failed rewrite lost."""
        facts = self.scan_in_place()
        for backup in self._copies.abandoned().values():
            facts = facts.unionByName(backup.join(facts, FACT_KEY, "left_anti"))
        return facts

    def scan_in_place(self) -> DataFrame:
        """Read only the table directory, ignoring rewrite backups."""
        return read_parquet(self.spark, _SCHEMA, self.path)

    def read(self, since: date | str | None = None) -> DataFrame:
        """Read all facts, or those on or after ``since``, pruning earlier partitions."""
        facts, start_date = self.scan(), parse_date(since)
        if start_date:
            partition_filter = (
                col(MONTH_COLUMN) >= month_key(lit(start_date))
            ) | month_partition_filter([])
            facts = facts.filter(partition_filter & (col("rating_date") >= start_date))
        return facts.drop(MONTH_COLUMN)

    def bulk_load(self, facts: DataFrame) -> int:
        """Append facts known to be new, clustered so each file covers a narrow range of movies."""
        self.journal.note(None)
        return self._write(
            _repartition_by_movie_range(facts, get_shuffle_partitions(self.spark)),
            "append",
        )

    def insert(self, batch: DataFrame, order_by: Sequence[str]) -> int:
        """Idempotently insert the first row for each new key and return the inserted row count."""
        month_sizes, days = _PartitionStats.of(batch)
        new_facts = get_rows_to_insert(
            self._rows_near(batch, month_sizes), batch, FACT_KEY, order_by
        )
        self.journal.note(days)
        return self._write(_repartition_by_month(new_facts, month_sizes), "append")

    def append(self, facts: DataFrame) -> int:
        """Append facts known to be new, without sorting them across files."""
        month_sizes, days = _PartitionStats.of(facts)
        self.journal.note(days)
        return self._write(_repartition_by_month(facts, month_sizes), "append")

    def rows_near(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored facts whose keys appear in ``batch``."""
        return self._rows_near(batch, _PartitionStats.of(batch).month_sizes)

    def rewrite(self, months: Sequence[int], num_partitions: int) -> None:
        """Rewrite the given months in place, using the ``bulk_load`` file layout."""
        with self._copies.holding(
            self.scan().filter(col(MONTH_COLUMN).isin(*months))
        ) as backup:
            self._write(
                _repartition_by_movie_range(backup, num_partitions), "overwrite"
            )

    def correct(self, old_facts: DataFrame, new_facts: DataFrame) -> None:
        """Delete the stored ``old_facts`` and insert ``new_facts`` for a subset of their keys.

        Only the affected month partitions are rewritten.
        """
        self.recover()
        month_sizes, days = _PartitionStats.of(old_facts)
        self.journal.note(days)
        unchanged_facts = (
            self.scan()
            .filter(col(MONTH_COLUMN).isin(*month_sizes))
            .join(old_facts, FACT_KEY, "left_anti")
        )
        with self._copies.holding(
            unchanged_facts.unionByName(_with_month(new_facts))
        ) as backup:
            self._write(
                _repartition_by_movie_range(backup, get_shuffle_partitions(self.spark)),
                "overwrite",
            )
            for empty_month in (
                month_sizes.keys() - _PartitionStats.of(backup).month_sizes.keys()
            ):
                empty_df = create_empty_df(self.spark, FACT_RATING_SCHEMA)
                write_table(
                    empty_df, f"{self.path}/{MONTH_COLUMN}={empty_month}", replace=True
                )

    def recover(self) -> None:
        """Restore facts lost in a failed rewrite from backup, preserving any loaded since."""
        for path, backup in self._copies.abandoned().items():
            self.append(backup.join(self.scan_in_place(), FACT_KEY, "left_anti"))
            self._copies.mark_recovered(path)

    def _rows_near(self, batch: DataFrame, month_sizes: dict[int, int]) -> DataFrame:
        # A misdated fact's key can belong to any month, so always include that whole partition.
        return _prune_for_batch(
            self.scan(), batch, month_sizes | {MISDATED_PARTITION: math.inf}
        )

    def _write(self, facts: DataFrame, mode: str) -> int:
        observed_df, observation = counted(facts)
        writer = observed_df.sortWithinPartitions(
            MONTH_COLUMN, "movie_id", "rating_ts"
        ).write.mode(mode)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            MONTH_COLUMN
        ).parquet(self.path)
        return observation.get["rows"]


def _with_month(facts: DataFrame) -> DataFrame:
    return conform_to_schema(facts, FACT_RATING_SCHEMA).withColumn(
        MONTH_COLUMN, partition_month()
    )


class _PartitionStats(NamedTuple):
    """Row counts per partition and the distinct rating dates, as days since the Unix epoch."""

    month_sizes: dict[int, int]
    days: set[int]

    @classmethod
    def of(cls, facts: DataFrame) -> _PartitionStats:
        days = collect_set(unix_date("rating_date"))
        month_stats = facts.groupBy(partition_month()).agg(count("*"), days).collect()
        return cls(
            {row[0]: row[1] for row in month_stats},
            {day for row in month_stats for day in row[2]},
        )


def _prune_for_batch(
    stored_facts: DataFrame, batch: DataFrame, month_sizes: dict[int, float]
) -> DataFrame:
    # A batch is mostly recent rows, plus a few late-arriving rows spread across older partitions.
    # Filter the sparse months with a broadcast semi join on the batch keys, so only the months
    # with many batch rows are shuffled.
    months = sorted(month_sizes, key=month_sizes.get)
    num_sparse = sum(
        total <= MAX_BROADCAST_KEYS
        for total in accumulate(map(month_sizes.get, months))
    )
    sparse_months = months[:num_sparse]
    dense_months = months[num_sparse:]

    sparse_keys = broadcast(
        batch.filter(partition_month().isin(sparse_months)).select(*FACT_KEY)
    )
    matched_facts = stored_facts.filter(col(MONTH_COLUMN).isin(sparse_months)).join(
        sparse_keys, FACT_KEY, "left_semi"
    )
    return (
        stored_facts.filter(col(MONTH_COLUMN).isin(dense_months))
        .unionByName(matched_facts)
        .drop(MONTH_COLUMN)
    )


def _repartition_by_movie_range(facts: DataFrame, num_partitions: int) -> DataFrame:
    # Range-partition on the full key so a skewed movie can be split across partitions.
    return _with_month(facts).repartitionByRange(
        num_partitions, MONTH_COLUMN, "movie_id", "rating_ts", "user_id"
    )


def _repartition_by_month(facts: DataFrame, month_sizes: dict[int, int]) -> DataFrame:
    """Repartition so each small month writes one file and large months are salted across tasks."""
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    rows_per_file = max(sum(month_sizes.values()) / num_partitions, MIN_ROWS_PER_FILE)
    salt_bucket_counts = [
        when(col(MONTH_COLUMN) == month, math.ceil(size / rows_per_file))
        for month, size in month_sizes.items()
        if size > rows_per_file
    ]
    salt = pmod(xxhash64(*FACT_KEY), coalesce(*salt_bucket_counts, lit(1)))
    return _with_month(facts).repartition(num_partitions, MONTH_COLUMN, salt)
