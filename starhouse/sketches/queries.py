"""Entry points that run the approximate queries on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.scratch import materialize
from starhouse.sketches import audience, popularity
from starhouse.sources.tables import Tables


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day, week, month and year from materialized daily sketches."""
    daily_sketches = audience.daily_user_sketches(Tables(spark, data_dir).facts)
    return audience.active_users(materialize(daily_sketches, "daily_user_sketches"))


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of genres."""
    tables = Tables(spark, data_dir)
    return audience.estimate_genre_overlap(tables.facts, tables.movies)


def approx_vote_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rating age (seconds since the movie's first rating) for each genre."""
    tables = Tables(spark, data_dir)
    return popularity.vote_age_quantiles(tables.facts, tables.movies)


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies that have at least 0.5% of a year's ratings."""
    return popularity.most_rated_movies(Tables(spark, data_dir).facts)
