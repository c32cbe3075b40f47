"""Detect bursts in a movie's daily vote count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_date, zeroifnull

from starhouse.functions.ratings import (
    MIN_VOTES,
    is_vote,
    mean_from_totals,
    vote_totals,
)
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize

MOVIE_DAY_KEYS = ["movie_id", "rating_date"]


def detect_burst_days(
    facts: DataFrame, min_votes: int = MIN_VOTES, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find movie-days with at least ``min_votes`` and ``factor`` times the trailing daily mean."""
    prior_window = (
        Window.partitionBy("movie_id").orderBy("day_no").rangeBetween(-prior_days, -1)
    )
    prior_votes = zeroifnull(F.sum("votes").over(prior_window))
    daily_totals = materialize(
        facts.filter(is_vote()).groupBy(*MOVIE_DAY_KEYS).agg(*vote_totals()), "days"
    )
    # Most movies never reach min_votes in a day, so filter them out before the window.
    candidate_movies = (
        daily_totals.filter(col("votes") >= min_votes).select("movie_id").distinct()
    )
    return (
        daily_totals.join(candidate_movies, "movie_id")
        .withColumn("day_no", unix_date("rating_date"))
        .withColumns(
            {
                "prior_votes": prior_votes,
                "prior_sum": F.sum("vote_sum").over(prior_window),
            }
        )
        .filter(col("votes") >= min_votes)
        .filter(prior_days * col("votes") >= factor * col("prior_votes"))
        .select(
            *MOVIE_DAY_KEYS,
            "votes",
            "prior_votes",
            mean_from_totals("vote_sum", "votes").alias("avg_rating"),
            mean_from_totals("prior_sum", "prior_votes").alias("prior_avg_rating"),
        )
    )


def add_voter_counts(bursts: DataFrame, facts: DataFrame) -> DataFrame:
    """Add distinct ``users`` to the ``detect_burst_days`` output, counting only burst days."""
    bursts = materialize(bursts, "bursts")
    votes = facts.filter(is_vote()).select(*FACT_KEY, "rating_date")
    return (
        lookup_join(votes, bursts.select(*MOVIE_DAY_KEYS), MOVIE_DAY_KEYS)
        .groupBy(*MOVIE_DAY_KEYS)
        .agg(count_distinct("user_id").alias("users"))
        .join(bursts, MOVIE_DAY_KEYS)
        .select(
            *MOVIE_DAY_KEYS,
            "votes",
            "users",
            "prior_votes",
            "avg_rating",
            "prior_avg_rating",
        )
    )
