"""Load valid ratings and quarantine invalid ones with a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from starhouse.concurrency import run_concurrently
from starhouse.functions.ratings import is_invalid_rating
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize
from starhouse.sources import files
from starhouse.sources.parquet import read_parquet
from starhouse.warehouse.load import to_facts, has_null_key
from starhouse.warehouse.store import Warehouse


def rejection_reason() -> Column:
    """Return the rejection reason for a raw rating, or null if it is valid."""
    return when(has_null_key(), "missing_key").when(is_invalid_rating(), "bad_rating")


def classify_ratings(raw_ratings: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each row: a rejection reason, already_stored, duplicate or inserted."""
    valid_df = raw_ratings.filter(rejection_reason().isNull())
    key_conflicts = (
        valid_df.groupBy(*FACT_KEY)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copies"))
        .join(
            stored_keys.select(*FACT_KEY, lit(True).alias("stored")), FACT_KEY, "left"
        )
        .filter("stored OR copies > 1")
    )
    outcome = (
        when(col("stored"), "already_stored")
        .when(col("row_id") > col("first_row_id"), "duplicate")
        .otherwise("inserted")
    )
    invalid_df = raw_ratings.withColumn("outcome", rejection_reason()).dropna(
        subset="outcome"
    )
    return (
        lookup_join(valid_df, key_conflicts, FACT_KEY, "left")
        .select(*raw_ratings.columns, outcome.alias("outcome"))
        .unionByName(invalid_df)
    )


def load_with_quarantine(warehouse: Warehouse, raw_ratings: DataFrame) -> DataFrame:
    """Insert valid rows, quarantine invalid ones, and return every row with its outcome.

    Rerunning does not create duplicates in either table.
    """
    stored_keys = warehouse.create().facts.rows_near(to_facts(raw_ratings))
    classified_df = materialize(classify_ratings(raw_ratings, stored_keys), "outcomes")
    new_facts = to_facts(classified_df.filter("outcome = 'inserted'"))
    run_concurrently(
        warehouse.spark,
        lambda: _write_quarantine(raw_ratings, quarantine_path(warehouse)),
        lambda: warehouse.users.insert(new_facts),
    )
    warehouse.facts.append(new_facts)
    return classified_df


def quarantine_path(warehouse: Warehouse) -> str:
    """Return the path of the quarantine table."""
    return f"{warehouse.root}/rating_quarantine"


def _write_quarantine(raw_ratings: DataFrame, path: str) -> None:
    invalid_df = raw_ratings.withColumn("reason", rejection_reason()).dropna(
        subset="reason"
    )
    files.make_folder(invalid_df.sparkSession, path)
    # A later file at the same path reuses the same row IDs, so deduplicate on content as well.
    dedup_key = struct("row_id", *FACT_KEY, "rating")
    quarantined_keys = read_parquet(
        invalid_df.sparkSession, invalid_df.schema, path
    ).select(dedup_key.alias("kept"))
    invalid_df.join(
        quarantined_keys, dedup_key == col("kept"), "left_anti"
    ).write.parquet(path, mode="append")
