"""Warehouse jobs that run against a data directory.

The directory is treated as read-only. Each job copies the tables it modifies to a new warehouse
under the scratch root, runs there, and returns the data it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.ratings import rating_nan_to_null
from starhouse.operators.reshape import union_with_label
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize, new_scratch_path
from starhouse.sources.tables import Tables
from starhouse.warehouse import changes, compaction, history, load, quarantine
from starhouse.warehouse.ledger import DeliveryLedger


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changed ratings that the load ignores because their key already exists."""
    tables = Tables(spark, data_dir)
    return changes.ignored_corrections(tables.facts, tables.raw_ratings)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which past months each delivery affects, and how late its new ratings arrive."""
    tables = Tables(spark, data_dir)
    return changes.late_arrivals(tables.facts, tables.raw_ratings)


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every version of each movie's title and genres."""
    tables = Tables(spark, data_dir)
    return materialize(
        history.movie_history(tables.movies, tables.raw_movies), "movie_history"
    )


def ratings_with_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw rating with its movie's title and genres as of that delivery."""
    tables = Tables(spark, data_dir)
    return history.ratings_with_catalog_as_of(
        tables.raw_ratings, tables.movies, tables.raw_movies
    )


def top_movies_after_each_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a snapshot of the top ten movies after each delivery."""
    tables = Tables(spark, data_dir)
    rankings = history.ranking_history(
        tables.facts, tables.movies, tables.raw_ratings, tables.raw_movies
    )
    return materialize(rankings, "ranking_history")
