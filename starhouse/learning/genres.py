"""Predict a genre for each movie from the other movies its voters rated.

The prediction is the genre that is most over-represented among those other movies. Evidence is
aggregated once over all movies, and each movie's own contribution is then subtracted. Integer sums
make this leave-one-out step exact, so labelled movies can be evaluated without label leakage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    try_divide,
    zeroifnull,
)

from starhouse.functions.genres import named_genres
from starhouse.functions.ratings import MIN_VOTES, is_vote
from starhouse.operators.ranking import add_row_number, top_k_per_group
from starhouse.operators.reshape import union_all
from starhouse.operators.skew import lookup_join, lookup_join_many, treat_hot_keys_apart
from starhouse.scratch import materialize, materialize_observed
from starhouse.sources.parquet import write_table

# Each voter's weight is divided among their movies, so highly active voters do not dominate.
VOTER_WEIGHT = 1_000_000
VOTER_DAMPING = 4


def predict_genres(
    facts: DataFrame, movies: DataFrame, min_voters: int = MIN_VOTES
) -> DataFrame:
    """Predict a genre for each catalog movie with enough voters, and flag if it is ``labelled``."""
    votes = facts.filter(is_vote()).select("user_id", "movie_id")
    user_movies = materialize(
        treat_hot_keys_apart(votes, ["user_id"], lambda df: df.distinct())
    )
    catalog = (
        movies.join(user_movies.groupBy("movie_id").count(), "movie_id", "left")
        .withColumn("genres", coalesce(named_genres(), array()))
        .select("movie_id", "genres", zeroifnull("count").alias("voters"))
    )
    catalog = materialize(catalog, "catalog")
    volumes = (
        catalog.select(explode("genres").alias("genre"), "voters")
        .groupBy("genre")
        .agg(F.sum(col("voters") + 1).alias("volume"))
    )
    volumes, totals = materialize_observed(
        add_row_number(volumes, [desc("volume"), "genre"], "rank"),
        "volumes",
        all=F.sum("volume"),
    )
    eligible_movies = catalog.filter(col("voters") >= min_voters)

    # Without evidence, fall back to the largest genre excluding the movie's own contribution. That
    # only lowers the movie's own n genres, so the fallback is among the top n + 1.
    fallback_ranks = sequence(lit(1), size("genres").cast("long") + 1)
    fallbacks = eligible_movies.select(
        "movie_id", explode(fallback_ranks).alias("rank")
    )
    candidates = (
        union_all([_compute_genre_evidence(user_movies, catalog, volumes), fallbacks])
        .groupBy("movie_id", "rank")
        .agg(F.max("evidence").alias("evidence"), F.max("own_part").alias("own_part"))
    )

    movie_window = Window.partitionBy("movie_id")
    movie_volume = col("voters") + 1
    has_genre = array_contains("genres", col("genre")).cast("long")
    expected_share = try_divide(
        "volume", (totals["all"] or 0) - size("genres") * movie_volume
    )
    candidates = (
        lookup_join_many(
            materialize(candidates, "options"),
            [(volumes, ["rank"]), (eligible_movies, ["movie_id"])],
        )
        .withColumn(
            "evidence", zeroifnull(col("evidence") - has_genre * col("own_part"))
        )
        .withColumn("volume", col("volume") - has_genre * movie_volume)
        .withColumn(
            "excess",
            col("evidence") - F.sum("evidence").over(movie_window) * expected_share,
        )
    )
    order_by = [(col("volume") > 0).desc(), desc("excess"), desc("volume"), "genre"]
    top_genres = top_k_per_group(candidates, ["movie_id"], order_by, 1).select(
        "movie_id", "genre"
    )
    return eligible_movies.join(top_genres, "movie_id", "left").selectExpr(
        "movie_id", "voters", "size(genres) > 0 AS labelled", "genre AS predicted_genre"
    )


def suggest_genres(
    facts: DataFrame, movies: DataFrame, suggestions_path: str
) -> DataFrame:
    """Return all genre predictions, and write those for unlabelled movies to a new table."""
    predictions = materialize(predict_genres(facts, movies), "genre-predictions")
    write_table(predictions.filter("NOT labelled").drop("labelled"), suggestions_path)
    return predictions


def _compute_genre_evidence(
    user_movies: DataFrame, catalog: DataFrame, volumes: DataFrame
) -> DataFrame:
    """Sum the voters' weighted movie counts as ``evidence`` for each movie and genre ``rank``.

    ``own_part`` is the contribution of a single movie to that sum.
    """
    movie_genres = catalog.select(
        "movie_id", posexplode("genres").alias("index", "genre")
    )
    movie_genres = materialize(
        lookup_join(movie_genres, volumes, ["genre"]).select(
            "movie_id", "index", "rank"
        )
    )
    # A voter's mix is replicated for each of their movies, so pack rank and count into one long.
    packed_entry = shiftleft(col("rank").cast("long"), 32) + col("movies")
    # A movie has one row per genre, or one row if it has none; count only its first row.
    weight = floor(VOTER_WEIGHT / (F.sum("first_rows") + VOTER_DAMPING))

    def build_user_profiles(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "rank")
            .agg(
                count("*").alias("movies"),
                count_if(zeroifnull("index") == 0).alias("first_rows"),
            )
            .groupBy("user_id")
            .agg(weight.alias("weight"), collect_list(packed_entry).alias("mix"))
        )

    def aggregate_evidence(df: DataFrame) -> DataFrame:
        return (
            df.select("movie_id", "weight", explode("mix").alias("entry"))
            .selectExpr(
                "*", "shiftright(entry, 32) AS rank", "entry & 4294967295 AS movies"
            )
            .groupBy("movie_id", "rank")
            .agg(
                F.sum(col("weight") * col("movies")).alias("evidence"),
                F.sum("weight").alias("own_part"),
            )
        )

    genre_votes = lookup_join(user_movies, movie_genres, ["movie_id"], "left")
    profiles = treat_hot_keys_apart(
        genre_votes, ["user_id"], build_user_profiles, like=user_movies
    )
    votes_with_profiles = lookup_join(
        user_movies, materialize(profiles, "genre-profiles"), ["user_id"]
    )
    return treat_hot_keys_apart(
        votes_with_profiles, ["movie_id"], aggregate_evidence, like=user_movies
    )
