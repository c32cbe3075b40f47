"""Read-only data quality reports over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators.reshape import union_with_label
from starhouse.quality import deliveries, gate, integrity
from starhouse.schemas import MOVIES_HEADER, RATINGS_HEADER
from starhouse.sources.tables import Tables


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality checks on each landed delivery and report whether it can be loaded."""
    tables = Tables(spark, data_dir)
    return gate.check_deliveries(tables.raw_ratings, tables.raw_movies)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the header of each delivered file for missing or unexpected columns."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        ratings=deliveries.header_report(tables.rating_records, RATINGS_HEADER),
        movies=deliveries.header_report(tables.movie_records, MOVIES_HEADER),
    )


def duplicate_rating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that fail the duplicate check and flag those with conflicting ratings."""
    return deliveries.find_duplicate_keys(Tables(spark, data_dir).raw_ratings)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each landed delivery: missing values, distinct values and range."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        ratings_raw=deliveries.profile_columns(
            tables.raw_ratings, list(RATINGS_HEADER.values())
        ),
        movies_raw=deliveries.profile_columns(
            tables.raw_movies, list(MOVIES_HEADER.values())
        ),
    )


def delivery_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's rating drift from the warehouse to detect broken or tampered feeds."""
    tables = Tables(spark, data_dir)
    return deliveries.rating_drift(tables.facts, tables.raw_ratings)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned facts, unreferenced dimension rows and invalid values in the warehouse."""
    tables = Tables(spark, data_dir)
    return integrity.check_integrity(tables.facts, tables.movies, tables.users)
