"""Movie popularity metrics: heavy hitters and rating age quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    year,
)

from starhouse.functions.genres import distinct_genres
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

COUNTERS_PER_YEAR = 4_096


def vote_age_quantiles(
    facts: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of rating age (seconds since the movie's first rating) for each genre.

    Non-positive timestamps come from unset clocks and are excluded.
    """
    valid_facts = facts.filter("rating_ts > 0").select(*FACT_KEY)
    first_ratings = valid_facts.groupBy("movie_id").agg(
        F.min("rating_ts").alias("debut_ts")
    )
    movie_lookup = first_ratings.join(
        movies.select("movie_id", distinct_genres().alias("genres")), "movie_id"
    )
    age_quantiles = percentile_approx(
        "age", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        lookup_join(valid_facts, materialize(movie_lookup, "debuts"), ["movie_id"])
        .select(explode("genres").alias("genre"), expr("rating_ts - debut_ts AS age"))
        .groupBy("genre")
        .agg(count("*").alias("facts"), age_quantiles.alias("age_seconds"))
        .withColumn("pct", lit(list(percentiles)))
        .select("genre", "facts", inline(arrays_zip("pct", "age_seconds")))
        .select("genre", "pct", "facts", "age_seconds")
    )


def most_rated_movies(facts: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return the movies with at least ``1 / share_denominator`` of a year's ratings.

    Counting every movie would shuffle the entire long tail. Instead, the first pass aggregates
    into a fixed number of hash buckets per year, like one row of a count-min sketch. A heavy
    hitter's bucket must also meet the threshold, and at most ``share_denominator`` buckets per
    year can do so. The second pass computes exact counts for only the movies in those buckets.
    """
    bucketed = facts.select(
        year("rating_date").alias("rating_year"),
        pmod(xxhash64("movie_id"), lit(COUNTERS_PER_YEAR)).alias("bucket"),
        "movie_id",
    )
    meets_threshold = col("count") * share_denominator >= col("year_facts")
    candidate_buckets = (
        bucketed.groupBy("rating_year", "bucket")
        .count()
        .withColumn(
            "year_facts", F.sum("count").over(Window.partitionBy("rating_year"))
        )
        .filter(meets_threshold)
        .drop("count")
    )
    return (
        bucketed.join(broadcast(candidate_buckets), ["rating_year", "bucket"])
        .groupBy("rating_year", "movie_id", "year_facts")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "facts_estimate")
    )
