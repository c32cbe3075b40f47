"""Entry points that run the reports on a data directory with default parameters.

Materialized reports are written to a new directory under the scratch root.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.reports import (
    catalog,
    charts,
    daily,
    genres,
    movies,
    patterns,
    rankings,
    users,
)
from starhouse.reports.dashboard import build_dashboard
from starhouse.scratch import materialize, new_scratch_path
from starhouse.sources.json_files import write_json
from starhouse.sources.tables import Tables

# Inclusive start date for reports that apply a date filter.
REPORT_START = date(1997, 1, 1)


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated movies with at least 10 ratings."""
    tables = Tables(spark, data_dir)
    return rankings.top_movies(tables.facts, tables.movies)


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 top-rated titles since 1997, combining movies with the same title."""
    tables = Tables(spark, data_dir)
    return rankings.top_titles(tables.facts, tables.movies, since=REPORT_START)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated genres of all time."""
    tables = Tables(spark, data_dir)
    return rankings.top_genres(tables.facts, tables.movies)


def top_genres_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated genres since 1997."""
    tables = Tables(spark, data_dir)
    return rankings.top_genres(tables.facts, tables.movies, since=REPORT_START)


def movie_stats_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each rated movie's rating count and mean as JSON records, and read them back."""
    tables = Tables(spark, data_dir)
    stats = rankings.movie_stats(rankings.movie_totals(tables.facts), tables.movies)
    return write_json(stats, new_scratch_path(spark, "movie_stats"))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated movies in each genre."""
    tables = Tables(spark, data_dir)
    return charts.top_movies_per_genre(tables.facts, tables.movies)


def monthly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 10 most-voted movies with their rank in the previous month."""
    tables = Tables(spark, data_dir)
    return charts.monthly_chart(tables.facts, tables.movies)


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by Bayesian average, shrinking low-vote scores toward the global mean."""
    tables = Tables(spark, data_dir)
    return charts.weighted_ranking(tables.facts, tables.movies)


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 movies with the highest distinct-user growth in the latest 30 days."""
    tables = Tables(spark, data_dir)
    return charts.trending_movies(tables.facts, tables.movies)


def rolling_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, 7-day and 30-day active users and a 7-day mean rating per calendar day."""
    return daily.rolling_metrics(Tables(spark, data_dir).facts)


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the pipe-delimited genres as a movie-to-genre bridge table."""
    return materialize(
        catalog.genre_bridge(Tables(spark, data_dir).movies), "movie_genre"
    )


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with identical titles, with per-movie and per-title rating statistics."""
    tables = Tables(spark, data_dir)
    return catalog.shared_titles(tables.facts, tables.movies)


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs at edit distance 1, where a typo may be splitting a movie's votes."""
    return catalog.near_duplicate_titles(Tables(spark, data_dir).movies)


def release_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies, votes, voters and mean rating by the release year in the title."""
    tables = Tables(spark, data_dir)
    return catalog.release_year_stats(tables.facts, tables.movies)


def genre_period_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up genre votes, users and mean rating by month, year and all time, with totals."""
    tables = Tables(spark, data_dir)
    return genres.period_cube(tables.facts, tables.movies)


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and rating statistics for genre pairs."""
    tables = Tables(spark, data_dir)
    return genres.pair_stats(tables.facts, tables.movies)


def one_vote_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of repeat votes on each movie's mean rating."""
    return movies.one_vote_per_user(Tables(spark, data_dir).facts)


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating quartiles and spread to distinguish polarizing movies from mediocre ones."""
    return movies.rating_distribution(Tables(spark, data_dir).facts)


def movie_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's cumulative vote count and mean rating for every day it was rated."""
    return movies.running_mean(Tables(spark, data_dir).facts)


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of ratings across movie and user deciles."""
    return patterns.popularity_deciles(Tables(spark, data_dir).facts)


def rerating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rating transitions when a user rates the same movie again."""
    return patterns.rerating_changes(Tables(spark, data_dir).facts)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each user's activity and rating statistics."""
    tables = Tables(spark, data_dir)
    return materialize(users.profiles(tables.facts, tables.users), "user_profiles")


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most-rated genres with the user's mean rating for each."""
    tables = Tables(spark, data_dir)
    return users.genre_affinity(tables.facts, tables.movies)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than 30 minutes."""
    return users.sessions(Tables(spark, data_dir).facts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and reactivated users for each monthly cohort over time."""
    return users.cohort_retention(Tables(spark, data_dir).facts)
