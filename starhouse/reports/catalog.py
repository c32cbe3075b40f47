"""Catalog reports: genre bridge table, duplicate and near-duplicate titles, and release years."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    struct,
    translate,
    trim,
    when,
)

from starhouse.functions.genres import split_genres
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.ratings import is_vote, mean_from_totals
from starhouse.operators.edit_distance import find_one_edit_pairs
from starhouse.operators.skew import lookup_join
from starhouse.reports.movies import movie_votes
from starhouse.reports.rankings import movie_totals
from starhouse.schemas import FACT_KEY

_NO_YEAR = -1


def genre_bridge(movies: DataFrame) -> DataFrame:
    """Build the movie-to-genre bridge table, with one row per raw genre token.

    Joining a movie's tokens in ``piece_no`` order reconstructs its original genre list.
    """
    return (
        movies.select("movie_id", split_genres().alias("genres"))
        .select("movie_id", size("genres").alias("pieces"), posexplode("genres"))
        .selectExpr("movie_id", "pos + 1 AS piece_no", "col AS genre", "pieces")
    )


def shared_titles(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies with identical titles, with per-movie and per-title rating statistics."""
    titled_movies = (
        movies.dropna(subset="title")
        .join(movie_totals(facts), "movie_id", "left")
        .select("movie_id", "title", zero_if_null("ratings"), "rated", "rating_sum")
    )
    duplicate_titles = (
        titled_movies.groupBy("title")
        .agg(
            count("*").alias("movies"),
            F.sum("ratings").alias("title_ratings"),
            mean_from_totals(F.sum("rating_sum"), F.sum("rated")).alias(
                "title_avg_rating"
            ),
        )
        .filter("movies > 1")
    )
    return lookup_join(titled_movies, duplicate_titles, ["title"]).select(
        "movie_id",
        "title",
        "movies",
        "ratings",
        mean_from_totals("rating_sum", "rated").alias("avg_rating"),
        "title_ratings",
        "title_avg_rating",
    )


def near_duplicate_titles(movies: DataFrame, min_length: int = 5) -> DataFrame:
    """Find pairs of normalized titles at edit distance 1, each keyed by its lowest movie ID.

    Normalization trims surrounding spaces and lowercases ASCII letters only.
    """
    normalized_title = translate(trim("title"), ascii_uppercase, ascii_lowercase)
    distinct_titles = (
        movies.groupBy(normalized_title.alias("spelling"))
        .agg(F.min("movie_id").alias("movie_id"), count("*").alias("movies"))
        .filter(length("spelling") >= min_length)
    )
    return find_one_edit_pairs(distinct_titles, key="movie_id", text="spelling").select(
        "movie_id_a", "movie_id_b", "spelling_a", "spelling_b", "movies_a", "movies_b"
    )


def release_year_stats(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate movies, votes and distinct voters by release year.

    The year is parsed from the title's trailing ``(YYYY)`` and is null if there is none.
    """
    year = regexp_extract("title", r"\(([0-9]{4})\) *\z", 1).try_cast("int")
    movie_years = movies.select("movie_id", coalesce(year, lit(_NO_YEAR)).alias("year"))
    most_voted = F.min(when(col("votes") > 0, struct(-col("votes"), "movie_id")))
    totals = (
        movie_years.join(movie_votes(facts), "movie_id", "left")
        .groupBy("year")
        .agg(
            count("*").alias("movies"),
            count("votes").alias("rated_movies"),
            F.sum("votes").alias("votes"),
            mean_from_totals(F.sum("vote_sum"), F.sum("votes")).alias("avg_rating"),
            most_voted["movie_id"].alias("top_movie_id"),
        )
    )
    voter_counts = (
        lookup_join(
            facts.filter(is_vote()).select(*FACT_KEY), movie_years, ["movie_id"]
        )
        .groupBy("year")
        .agg(count_distinct("user_id").alias("users"))
    )
    return totals.join(voter_counts, "year", "left").select(
        nullif(col("year"), lit(_NO_YEAR)).alias("release_year"),
        "movies",
        "rated_movies",
        zero_if_null("votes"),
        zero_if_null("users"),
        "avg_rating",
        "top_movie_id",
    )
