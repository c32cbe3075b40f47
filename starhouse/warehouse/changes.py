"""Audit reports on the changes a load applies and the updates it silently ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from starhouse.functions.dates import epoch_to_date, month_start
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.ratings import rating_nan_to_null
from starhouse.operators.merge import anti_join
from starhouse.schemas import FACT_KEY
from starhouse.warehouse.facts import prune_facts_for_batch
from starhouse.warehouse.load import to_facts


def movie_changes(movies: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Return each movie's values before and after an upsert, along with the change type."""
    incoming = (
        raw_movies.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(
            max_by(struct("title", "genres"), "row_id").alias("new"),
            count("*").alias("delivered_rows"),
        )
    )
    existing = movies.select("movie_id", struct("title", "genres").alias("old"))
    merged = coalesce("new", "old")
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "untouched")
        .when(col("new") == col("old"), "unchanged")
        .otherwise("updated")
    )
    return existing.join(incoming, "movie_id", "full").select(
        "movie_id",
        merged["title"].alias("title"),
        merged["genres"].alias("genres"),
        col("old.title").alias("old_title"),
        col("old.genres").alias("old_genres"),
        outcome.alias("outcome"),
        zero_if_null("delivered_rows"),
    )


def new_users(users: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Return incoming users missing from ``users``, with their first delivery and row count."""
    incoming = (
        raw_ratings.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.min("batch_no").alias("first_batch_no"),
            count("*").alias("delivered_rows"),
        )
    )
    return anti_join(incoming, users, ["user_id"])


def ignored_corrections(facts: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Return the keys whose latest incoming rating differs from the one the load retains."""
    incoming = (
        to_facts(raw_ratings, "row_id")
        .groupBy(*FACT_KEY)
        .agg(
            min_by("rating", "row_id").alias("first_rating"),
            max_by("rating", "row_id").alias("latest_rating"),
            F.max("row_id").alias("latest_row_id"),
        )
    )
    facts = prune_facts_for_batch(facts, to_facts(raw_ratings))
    existing = facts.select(
        *FACT_KEY, rating_nan_to_null().alias("rating"), lit(True).alias("stored")
    )
    retained_rating = when(col("stored"), col("rating")).otherwise(col("first_rating"))
    return (
        incoming.join(existing, FACT_KEY, "left")
        .filter(~retained_rating.eqNullSafe(col("latest_rating")))
        .select(
            *FACT_KEY,
            retained_rating.alias("kept_rating"),
            when(col("stored"), "stored").otherwise("delivered").alias("kept_from"),
            "latest_rating",
            "latest_row_id",
        )
    )


def late_arrivals(facts: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Count new facts, and those older than the prior high-water mark, by delivery and month."""
    incoming = to_facts(raw_ratings, "batch_no")
    # An unpartitioned window is safe here: there is only one row per delivery.
    prior_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_mark = greatest(
        F.max("latest").over(prior_batches), facts.agg(F.max("rating_ts")).scalar()
    )
    high_water_marks = (
        incoming.groupBy("batch_no")
        .agg(F.max("rating_ts").alias("latest"))
        .select("batch_no", high_water_mark.alias("mark"))
    )

    first_seen = incoming.groupBy(*FACT_KEY).agg(F.min("batch_no").alias("batch_no"))
    is_late = col("rating_ts") < col("mark")
    return (
        anti_join(first_seen, prune_facts_for_batch(facts, incoming), FACT_KEY)
        .join(broadcast(high_water_marks), "batch_no")
        .withColumn("rating_date", epoch_to_date())
        .groupBy("batch_no", month_start().alias("month_start"))
        .agg(
            count("*").alias("new_facts"),
            count_if(is_late).alias("late_facts"),
            count_distinct("rating_date").alias("days_touched"),
            F.max(when(is_late, try_subtract("mark", "rating_ts"))).alias(
                "max_late_seconds"
            ),
        )
    )
