"""Loads that support rolling back individual deliveries.

A regular load retains neither row lineage nor the rows dropped by deduplication. The ledger logs
every delivered row, along with the rows previously stored under the same keys. Withdrawing a
delivery reruns conflict resolution for its keys without it, and corrects only the rows that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from starhouse import schemas
from starhouse.concurrency import run_concurrently
from starhouse.operators.merge import first_per_key, last_per_key, find_new_keys
from starhouse.operators.reshape import union_with_label, union_all
from starhouse.operators.skew import lookup_join
from starhouse.scratch import materialize
from starhouse.sources import files
from starhouse.sources.parquet import conform_to_schema, read_parquet
from starhouse.warehouse.load import DELIVERY_ORDER, LoadResult, to_facts, load_rows
from starhouse.warehouse.metrics import materialize_daily_metrics
from starhouse.warehouse.store import Warehouse


class _TableSpec(NamedTuple):
    name: str
    schema: str
    key: list[str]
    winners: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

    @property
    def log_schema(self) -> str:
        """The log's schema. Pre-existing rows have a null ``batch_no``, which sorts first."""
        return f"{self.schema}, batch_no int, row_id bigint"


_FACTS = _TableSpec(
    "fact_rating", schemas.FACT_RATING_SCHEMA, schemas.FACT_KEY, first_per_key
)
_MOVIES = _TableSpec("dim_movie", schemas.DIM_MOVIE_SCHEMA, ["movie_id"], last_per_key)
_USERS = _TableSpec("dim_user", schemas.DIM_USER_SCHEMA, ["user_id"], first_per_key)
_TABLES = (_FACTS, _MOVIES, _USERS)


class DeliveryLedger:
    """A log of a warehouse's deliveries that allows each one to be rolled back.

    Once it is in use, all further loads must go through it, in ascending order of ``batch_no``.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse.create()
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/ledger"

    def load(self, ratings: DataFrame, movies: DataFrame) -> LoadResult:
        """Log and load raw deliveries without validation, skipping withdrawn deliveries."""
        is_active = ~col("batch_no").isin(self._withdrawn())
        ratings = ratings.filter(is_active)
        movies = movies.filter(is_active)
        facts = to_facts(ratings, *DELIVERY_ORDER)
        users = facts.groupBy("user_id", "batch_no").agg(
            F.min("row_id").alias("row_id")
        )
        incoming_dfs = facts, movies.dropna(subset="movie_id"), users
        self._for_each_table(self._record, self._stored_near(facts), incoming_dfs)
        return load_rows(self._warehouse, ratings, movies, DELIVERY_ORDER)

    def withdraw(self, batch_no: int) -> DataFrame:
        """Roll back a delivery as if it had never been loaded, and return the affected rows.

        Each row has its ``table_name``, its key, an ``outcome`` of removed or changed, and its new
        values. An interrupted withdrawal can be completed by rerunning it.
        """
        batch_logs = [
            self._log(table).filter(col("batch_no") == batch_no) for table in _TABLES
        ]
        if batch_no not in self._withdrawn() and not union_all(batch_logs).isEmpty():
            files.write_line(
                self._spark, f"{self._root}/withdrawn/{batch_no}", "withdrawn"
            )
        corrections = self._for_each_table(
            self._corrections, self._stored_near(batch_logs[0]), batch_logs
        )

        # Correct facts first so that no fact ever references a deleted user.
        warehouse = self._warehouse
        correction_fns = (
            warehouse.facts.correct,
            self._correct_movies,
            self._correct_users,
        )
        for apply_corrections, changes in zip(correction_fns, corrections):
            if not changes.isEmpty():
                apply_corrections(
                    changes.select("old.*"),
                    changes.dropna(subset="new").select("new.*"),
                )
        materialize_daily_metrics(warehouse)

        outcome = when(isnull("new"), "removed").otherwise("changed").alias("outcome")
        facts, movies, users = corrections
        return union_with_label(
            "table_name",
            fact_rating=facts.select(*_FACTS.key, outcome, "new.rating"),
            dim_movie=movies.select("movie_id", outcome, "new.title", "new.genres"),
            dim_user=users.select("user_id", outcome),
        )

    def _for_each_table(
        self, func: Callable, *per_table_args: Sequence[DataFrame]
    ) -> list:
        return run_concurrently(
            self._spark,
            *(partial(func, *args) for args in zip(_TABLES, *per_table_args)),
        )

    def _stored_near(self, facts: DataFrame) -> list[DataFrame]:
        warehouse = self._warehouse
        return [
            warehouse.facts.rows_near(facts),
            warehouse.movies.read(),
            warehouse.users.read(),
        ]

    def _record(
        self, table: _TableSpec, stored_df: DataFrame, incoming_df: DataFrame
    ) -> None:
        new_keys = find_new_keys(self._log(table), incoming_df, table.key)
        log_entries = union_all(
            [incoming_df, stored_df.join(new_keys, table.key, "left_semi")]
        )
        conform_to_schema(log_entries, table.log_schema).write.parquet(
            f"{self._root}/{table.name}", "append"
        )

    def _corrections(
        self, table: _TableSpec, stored_df: DataFrame, batch_log: DataFrame
    ) -> DataFrame:
        """Return the batch's changed keys with their ``old`` and ``new`` (null if deleted) rows."""
        affected_keys = batch_log.select(*table.key).distinct()
        is_active = isnull("batch_no") | ~col("batch_no").isin(self._withdrawn())
        candidates = lookup_join(
            self._log(table).filter(is_active), affected_keys, table.key
        )
        resolved_df = table.winners(candidates, table.key, DELIVERY_ORDER)
        row_struct = struct(*stored_df.columns)
        old_df = stored_df.join(affected_keys, table.key, "left_semi").select(
            *table.key, row_struct.alias("old")
        )
        joined_df = old_df.join(
            resolved_df.select(*table.key, row_struct.alias("new")), table.key, "left"
        )
        return materialize(
            joined_df.filter(~col("old").eqNullSafe(col("new"))), "corrections"
        )

    def _correct_movies(self, old_movies: DataFrame, new_movies: DataFrame) -> None:
        movies = self._warehouse.movies
        movies.replace(
            movies.read()
            .join(old_movies, "movie_id", "left_anti")
            .unionByName(new_movies)
        )

    def _correct_users(self, old_users: DataFrame, _: DataFrame) -> None:
        self._warehouse.users.remove(old_users)

    def _log(self, table: _TableSpec) -> DataFrame:
        files.make_folder(self._spark, f"{self._root}/{table.name}")
        return read_parquet(self._spark, table.log_schema, f"{self._root}/{table.name}")

    def _withdrawn(self) -> list[int]:
        return [
            int(name)
            for name in files.list_child_names(self._spark, f"{self._root}/withdrawn")
        ]
