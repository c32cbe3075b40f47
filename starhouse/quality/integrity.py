"""Integrity audits for the warehouse, which has no foreign keys and may hold unvalidated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, nullifzero, when

from starhouse.functions.dates import epoch_to_date
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.ratings import is_invalid_rating, rating_nan_to_null
from starhouse.operators.skew import lookup_join


def check_integrity(facts: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Return the affected fact count per finding and movie or user; empty if all checks pass."""
    has_date_mismatch = ~col("rating_date").eqNullSafe(epoch_to_date())
    movie_stats = (
        facts.groupBy("movie_id")
        .agg(
            F.count("*").alias("count"),
            count_if(is_invalid_rating()).alias("invalid"),
            count_if(has_date_mismatch).alias("misdated"),
        )
        .join(
            movies.select("movie_id", isnull("title").alias("untitled")),
            "movie_id",
            "full",
        )
    )
    known_users = users.withColumn("listed", lit(True))
    user_stats = facts.groupBy("user_id").count().join(known_users, "user_id", "full")
    return _unpivot_findings(
        movie_stats,
        "movie_id",
        orphan_movie=when(isnull("untitled"), col("count")),
        unrated_movie=when(isnull("count"), 0),
        untitled_movie=when(col("untitled"), zero_if_null("count")),
        invalid_rating=nullifzero("invalid"),
        wrong_date=nullifzero("misdated"),
    ).unionByName(
        _unpivot_findings(
            user_stats,
            "user_id",
            orphan_user=when(isnull("listed"), col("count")),
            idle_user=when(isnull("count"), 0),
        )
    )


def _unpivot_findings(
    entity_stats: DataFrame, key: str, **counts_by_finding: Column
) -> DataFrame:
    """Unpivot fact counts into one row per entity and finding, dropping null counts."""
    count_cols = [
        count.cast("long").alias(finding)
        for finding, count in counts_by_finding.items()
    ]
    return (
        entity_stats.unpivot(key, count_cols, "finding", "facts")
        .dropna(subset="facts")
        .select("finding", col(key).alias("entity_id"), "facts")
    )


def movie_control_totals(
    facts: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute per-movie control totals across all three tables for reconciling two loads."""
    movie_user_totals = facts.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("facts"), F.sum(rating_nan_to_null()).alias("rating_sum")
    )
    movie_totals = (
        lookup_join(
            movie_user_totals,
            users.withColumn("listed", lit(True)),
            ["user_id"],
            "left",
        )
        .groupBy("movie_id")
        .agg(
            F.sum("facts").alias("facts"),
            F.count("listed").alias("known_users"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return movies.join(movie_totals, "movie_id", "full").select(
        *movies.columns, *map(zero_if_null, ("facts", "known_users", "rating_sum"))
    )
