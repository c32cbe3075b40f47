"""Segment users by the genre distribution of the movies they rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from starhouse.functions.genres import named_genres
from starhouse.functions.ratings import is_vote
from starhouse.learning.clusters import assign_clusters
from starhouse.operators.ranking import add_row_number
from starhouse.operators.skew import lookup_join, treat_hot_keys_apart
from starhouse.scratch import materialize, materialize_counted
from starhouse.sources.parquet import write_table


def segment_users_by_genre(
    facts: DataFrame,
    movies: DataFrame,
    summary_path: str,
    segments: int = 8,
    min_movies: int = 10,
) -> DataFrame:
    """Return the segment and distance to its centroid for each user with enough movies.

    Writes a new table to ``summary_path`` with one row per segment and genre, holding the segment's
    ``users`` count and ``mean_share``. Vectors are sparse, so any number of genres is supported.
    """
    catalog = movies.select("movie_id", named_genres().alias("genres")).filter(
        "size(genres) > 0"
    )
    genre_names = catalog.select(explode("genres").alias("genre")).distinct()
    genres = add_row_number(genre_names, ["genre"], "number").selectExpr(
        "genre", "int(number - 1) AS index"
    )
    genres, n_genres = materialize_counted(genres, "genres")
    user_vectors = _compute_genre_shares(facts, catalog, genres, n_genres).filter(
        col("movies") >= min_movies
    )
    users, _ = assign_clusters(user_vectors, "user_id", "mix", segments, iterations=30)
    users = users.withColumnRenamed("cluster", "segment")

    entries = inline(arrays_zip("mix.indices", "mix.values")).alias("index", "share")
    shares = users.select("user_id", "movies", "segment", entries)
    segment_sizes = users.groupBy("segment").agg(F.count("*").alias("users"))
    summary = (
        shares.groupBy("segment", "index")
        .agg(F.sum("share").alias("total"))
        .join(broadcast(segment_sizes), "segment")
        .join(genres, "index")
        .selectExpr("segment", "users", "index", "genre", "total / users AS mean_share")
    )
    summary = write_table(summary, summary_path)

    # Each genre absent from a user's vector adds its squared mean share to the squared distance.
    sum_of_squares = F.sum(col("mean_share") ** 2)
    centroid_sq_norms = summary.groupBy("segment").agg(sum_of_squares.alias("whole"))
    distance = expr("sqrt(own + greatest(whole - shared, 0)) AS distance")
    return (
        lookup_join(shares, summary, ["segment", "index"])
        .groupBy("user_id", "movies", "segment")
        .agg(
            expr("sum(pow(share - mean_share, 2)) AS own"),
            sum_of_squares.alias("shared"),
        )
        .join(broadcast(centroid_sq_norms), "segment")
        .select("user_id", "movies", "segment", distance)
    )


def _compute_genre_shares(
    facts: DataFrame, catalog: DataFrame, genres: DataFrame, n_genres: int
) -> DataFrame:
    """Return each user's count of ``movies`` with a genre and sparse genre share vector ``mix``."""
    votes = facts.filter(is_vote()).select("user_id", "movie_id")
    movie_genres = catalog.select(
        "movie_id", posexplode("genres").alias("place", "genre")
    )
    movie_genres = materialize(
        lookup_join(movie_genres, genres, ["genre"]).drop("genre"), "movie-genres"
    )

    def count_genres_per_user(df: DataFrame) -> DataFrame:
        # A movie has one row per genre; count only its first row to avoid double counting.
        return (
            df.distinct()
            .groupBy("user_id", "index")
            .agg(
                F.count("*").alias("count"),
                count_if(col("place") == 0).alias("first_rows"),
            )
            .groupBy("user_id")
            .agg(
                F.sum("first_rows").alias("movies"),
                F.sum("count").alias("total"),
                sort_array(collect_list(struct("index", "count"))).alias("entries"),
            )
        )

    genre_votes = lookup_join(votes, movie_genres, ["movie_id"])
    genre_counts = treat_hot_keys_apart(
        genre_votes, ["user_id"], count_genres_per_user, like=votes
    )
    share_vector = struct(
        lit(n_genres).alias("size"),
        col("entries.index").alias("indices"),
        transform("entries.count", lambda count: count / col("total")).alias("values"),
    )
    return genre_counts.select("user_id", "movies", share_vector.alias("mix"))
