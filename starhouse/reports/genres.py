"""Genre rollups by time period and genre co-occurrence statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    isnull,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from starhouse.functions.genres import distinct_genres
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.ratings import (
    is_vote,
    mean_from_totals,
    merged_vote_totals,
    vote_totals,
)
from starhouse.operators.reshape import suffix_columns
from starhouse.operators.skew import lookup_join, treat_hot_keys_apart
from starhouse.reports.movies import movie_votes
from starhouse.schemas import FACT_KEY

_CUBE_KEYS = ["genre", "year", "month"]
_TIME_GRAINS = ("month", "year", "all")


def period_cube(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate votes, users, movies and mean rating per genre at month, year and all-time grain.

    Rows with a null genre are period totals that count each vote once. A rollup with distinct
    counts would shuffle nine copies of each vote-genre row. Flagging each user's or movie's first
    month, per year and overall, makes those counts additive, so the rollup only needs sums.
    """
    votes = facts.filter(is_vote()).withColumns(
        {"year": F.year("rating_date"), "month": F.month("rating_date")}
    )
    catalog = movies.select("movie_id", distinct_genres().alias("genres"))
    genre_or_total = explode(concat(coalesce("genres", array()), array(lit(None))))

    def aggregate_movie_months(df: DataFrame) -> DataFrame:
        monthly = df.groupBy("movie_id", "year", "month").agg(*vote_totals())
        return monthly.withColumns(_first_occurrence_flags("movies", "movie_id"))

    def deduplicate_user_months(df: DataFrame) -> DataFrame:
        monthly = df.select(
            genre_or_total.alias("genre"), "user_id", "year", "month"
        ).distinct()
        return monthly.withColumns(_first_occurrence_flags("users", "user_id", "genre"))

    movie_months = (
        treat_hot_keys_apart(votes, ["movie_id"], aggregate_movie_months)
        .join(catalog, "movie_id", "left")
        .withColumn("genre", genre_or_total)
    )
    enriched = lookup_join(
        votes.select(*FACT_KEY, "year", "month"), catalog, ["movie_id"], "left"
    )
    user_months = treat_hot_keys_apart(
        enriched, ["user_id"], deduplicate_user_months, like=votes
    )

    flag_cols = [
        f"{name}_{grain}" for name in ("users", "movies") for grain in _TIME_GRAINS
    ]
    agg_exprs = [
        *merged_vote_totals(),
        *(F.sum(name).alias(name) for name in flag_cols),
    ]
    cube = (
        movie_months.unionByName(user_months, allowMissingColumns=True)
        .groupBy(*_CUBE_KEYS)
        .agg(*agg_exprs)
        .groupingSets([_CUBE_KEYS, ["genre", "year"], ["genre"]], *_CUBE_KEYS)
        .agg(*agg_exprs)
    )
    period_label = _select_by_grain(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    period_votes = F.max("votes").over(Window.partitionBy("year", "month"))
    return cube.select(
        period_label.alias("period_label"),
        "genre",
        "votes",
        _select_by_grain(*(col(f"users_{grain}") for grain in _TIME_GRAINS)).alias(
            "users"
        ),
        _select_by_grain(*(col(f"movies_{grain}") for grain in _TIME_GRAINS)).alias(
            "movies"
        ),
        mean_from_totals("vote_sum", "votes", 3).alias("avg_rating"),
        (col("votes") / period_votes).alias("vote_share"),
    )


def _first_occurrence_flags(name: str, *keys: str) -> dict[str, Column]:
    """Build 0/1 flags for each key's first occurrence per month, per year and overall.

    Input rows must be unique per key and month.
    """
    previous_year = lag("year").over(Window.partitionBy(*keys).orderBy("year", "month"))
    return {
        f"{name}_month": lit(1),
        f"{name}_year": when(previous_year == col("year"), 0).otherwise(1),
        f"{name}_all": previous_year.isNull().cast("int"),
    }


def _select_by_grain(month: Column, year: Column, all_time: Column) -> Column:
    return when(isnull("year"), all_time).when(isnull("month"), year).otherwise(month)


def pair_stats(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the movie count, lift and rating statistics for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so pairs are generated once per distinct set.
    """
    genre_sets = (
        movies.select("movie_id", sort_array(distinct_genres()).alias("genres"))
        .filter(size("genres") > 1)
        .join(movie_votes(facts), "movie_id", "left")
        .groupBy("genres")
        .agg(count("*").alias("movies"), *merged_vote_totals())
    )
    pairs = (
        genre_sets.select("*", posexplode("genres").alias("index", "genre_a"))
        .withColumn(
            "genre_b", explode(F.slice("genres", col("index") + 2, size("genres")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movies"), *merged_vote_totals())
    )
    counts = (
        movies.select(explode(distinct_genres()).alias("genre"))
        .groupBy("genre")
        .count()
    )
    num_with_genre = movies.agg(
        count_if(size(distinct_genres()) > 0).cast("double")
    ).scalar()
    lift = (
        col("movies")
        * num_with_genre
        / (col("count_a").cast("double") * col("count_b"))
    )
    return (
        pairs.join(suffix_columns(counts, "_a"), "genre_a")
        .join(suffix_columns(counts, "_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "movies",
            lift.alias("lift"),
            zero_if_null("votes"),
            mean_from_totals("vote_sum", "votes").alias("avg_rating"),
        )
    )
