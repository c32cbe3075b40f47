"""Rankings of the top-rated movies, titles and genres.

All three pre-aggregate the facts to one row per movie before joining the catalog. This keeps the
join one-to-one, avoids skew from popular movies, and explodes genres per movie rather than per
rating. Facts with no matching movie are dropped. Means include out-of-range ratings but exclude
null and NaN.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last, explode

from starhouse.functions.dates import on_or_after
from starhouse.functions.genres import split_genres
from starhouse.functions.ratings import (
    MIN_VOTES,
    mean_from_totals,
    merged_rating_totals,
    rating_totals,
)
from starhouse.operators.ranking import top_k

StartDate = date | str | None


def movie_totals(facts: DataFrame, since: StartDate = None) -> DataFrame:
    """Compute additive rating totals per movie, optionally only for dates on or after ``since``."""
    return facts.filter(on_or_after(since)).groupBy("movie_id").agg(*rating_totals())


def movie_stats(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the fact count and mean rating of each rated movie in the catalog."""
    return totals.join(movies, "movie_id").select(
        "movie_id", "title", "genres", "ratings", _avg_rating()
    )


def title_stats(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the fact count and mean rating per title, combining movies with identical titles."""
    title_totals = (
        totals.join(movies, "movie_id").groupBy("title").agg(*merged_rating_totals())
    )
    return title_totals.select("title", "ratings", _avg_rating())


def genre_stats(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and mean per raw genre token, excluding null and NaN ratings."""
    return (
        totals.join(movies, "movie_id")
        .withColumn("genre", explode(split_genres()))
        .groupBy("genre")
        .agg(*merged_rating_totals())
        .select("genre", col("rated").alias("total_ratings"), _avg_rating())
    )


def top_rated(
    stats: DataFrame, key: str, votes_col: str, limit: int, min_votes: int
) -> DataFrame:
    """Return the top ``limit`` rows with at least ``min_votes`` votes, by rounded mean rating.

    Ties are broken by ``votes_col`` descending, then ``key`` ascending.
    """
    order_by = [desc_nulls_last("avg_rating"), desc(votes_col), asc_nulls_last(key)]
    return top_k(stats.filter(col(votes_col) >= min_votes), order_by, limit)


def top_movies(
    facts: DataFrame,
    movies: DataFrame,
    limit: int = 10,
    min_votes: int = MIN_VOTES,
    since: StartDate = None,
) -> DataFrame:
    """Return the top-rated movies."""
    stats = movie_stats(movie_totals(facts, since), movies)
    return top_rated(stats, "movie_id", "ratings", limit, min_votes)


def top_titles(
    facts: DataFrame,
    movies: DataFrame,
    limit: int = 15,
    min_votes: int = MIN_VOTES,
    since: StartDate = None,
) -> DataFrame:
    """Return the top-rated titles."""
    stats = title_stats(movie_totals(facts, since), movies)
    return top_rated(stats, "title", "ratings", limit, min_votes)


def top_genres(
    facts: DataFrame,
    movies: DataFrame,
    limit: int = 10,
    min_votes: int = MIN_VOTES,
    since: StartDate = None,
) -> DataFrame:
    """Return the top-rated genres."""
    stats = genre_stats(movie_totals(facts, since), movies)
    return top_rated(stats, "genre", "total_ratings", limit, min_votes)


def _avg_rating() -> Column:
    return mean_from_totals("rating_sum", "rated").alias("avg_rating")
