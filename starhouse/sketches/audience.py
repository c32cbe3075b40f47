"""Approximate distinct user counts by period and genre, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from starhouse.functions.genres import distinct_genres
from starhouse.operators.reshape import suffix_columns
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY

# Log base 2 of the number of sketch entries. This size gives a standard error of 0.8%.
LOG_SKETCH_SIZE = 14


def daily_user_sketches(facts: DataFrame) -> DataFrame:
    """Return the rating count and a HyperLogLog sketch of users (about 16 KiB) for each day."""
    return facts.groupBy("rating_date").agg(
        count("*").alias("ratings_cnt"),
        hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("users"),
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to rating counts and estimated users per day, week, month and year."""
    period_starts = [col("rating_date").alias("day")]
    period_starts += [
        trunc("rating_date", grain).alias(grain) for grain in ("week", "month", "year")
    ]
    return (
        daily_sketches.unpivot(
            ["ratings_cnt", "users"], period_starts, "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("ratings_cnt").alias("ratings_cnt"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_genre_overlap(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the size of the audience union and intersection for each pair of genres.

    Each genre's users are aggregated into a theta sketch because HyperLogLog does not support
    intersection. Later steps process only one row per genre or per genre pair.
    """
    movie_genres = movies.select("movie_id", distinct_genres().alias("genres"))
    genre_sketches = (
        lookup_join(facts.select(*FACT_KEY), movie_genres, ["movie_id"])
        .select(explode("genres").alias("genre"), "user_id")
        .groupBy("genre")
        .agg(theta_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("users"))
        .withColumn("number", row_number().over(Window.orderBy("genre")))
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", LOG_SKETCH_SIZE)
    )
    overlap_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        suffix_columns(genre_sketches, "_b")
        .filter("number_b > 1")
        .withColumn("number_a", explode(sequence(lit(1), col("number_b") - 1)))
        .join(suffix_columns(genre_sketches, "_a"), "number_a")
        .select(
            "genre_a",
            "genre_b",
            union_size.alias("either_estimate"),
            overlap_size.alias("both_estimate"),
        )
        .withColumn("both_estimate", least("both_estimate", "either_estimate"))
    )
