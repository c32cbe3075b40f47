"""Per-movie voter statistics, rating distributions and running means, using valid votes only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, max_by, sqrt, when

from starhouse.functions.ratings import (
    MIN_LIKE_STARS,
    MIN_VOTES,
    is_vote,
    mean_from_totals,
    rounded_mean,
    vote_totals,
)
from starhouse.operators.ranking import add_running_total
from starhouse.operators.skew import lookup_join

DISLIKE_THRESHOLD = 2


def movie_votes(facts: DataFrame) -> DataFrame:
    """Aggregate ``votes`` and ``vote_sum`` for each movie with at least one valid vote."""
    return facts.filter(is_vote()).groupBy("movie_id").agg(*vote_totals())


def one_vote_per_user(facts: DataFrame) -> DataFrame:
    """Compare each movie's mean rating before and after deduplicating to users' latest votes."""
    return (
        facts.filter(is_vote())
        .groupBy("movie_id", "user_id")
        .agg(*vote_totals(), max_by("rating", "rating_ts").alias("latest"))
        .groupBy("movie_id")
        .agg(
            F.sum("votes").alias("votes"),
            mean_from_totals(F.sum("vote_sum"), F.sum("votes")).alias("avg_rating"),
            F.count("*").alias("voters"),
            rounded_mean("latest").alias("latest_avg_rating"),
            count_if(col("votes") > 1).alias("repeat_voters"),
            F.max("votes").alias("max_votes_by_user"),
        )
    )


def rating_distribution(facts: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compute exact quartiles, standard deviation and polarization from per-movie histograms."""
    rating = col("rating").cast("double")
    count = col("count")
    histogram = facts.filter(is_vote()).groupBy("movie_id", "rating").count()
    histogram = add_running_total(
        histogram, count, ["rating"], "reached", group=["movie_id"]
    )
    totals = (
        histogram.groupBy("movie_id")
        .agg(
            F.sum(count).alias("votes"),
            (F.sum(rating * count) / F.sum(count)).alias("mean"),
        )
        .filter(col("votes") >= min_votes)
    )

    def quartile(n: int) -> Column:
        return F.min(when(4 * col("reached") >= n * col("votes"), rating))

    def count_votes_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    variance = F.sum(count * (rating - col("mean")) ** 2) / col("votes")
    return (
        lookup_join(histogram, totals, ["movie_id"])
        .groupBy("movie_id", "votes")
        .agg(
            quartile(1).alias("p25"),
            quartile(2).alias("p50"),
            quartile(3).alias("p75"),
            sqrt(variance).alias("std_rating"),
            count_votes_if(rating <= DISLIKE_THRESHOLD).alias("low_votes"),
            count_votes_if(rating >= MIN_LIKE_STARS).alias("high_votes"),
        )
        .withColumn("polarization", 2 * least("low_votes", "high_votes") / col("votes"))
    )


def running_mean(facts: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Compute each movie's cumulative vote count and mean rating for every day it was rated."""
    cumulative = Window.partitionBy("movie_id").orderBy("rating_date")
    total_votes = F.sum("votes").over(cumulative)
    return (
        facts.filter(is_vote())
        .groupBy("movie_id", "rating_date")
        .agg(*vote_totals())
        .select(
            "movie_id",
            "rating_date",
            col("votes").alias("day_votes"),
            total_votes.alias("total_votes"),
            mean_from_totals(F.sum("vote_sum").over(cumulative), total_votes).alias(
                "avg_rating"
            ),
        )
        .withColumn("qualified", col("total_votes") >= min_votes)
    )
