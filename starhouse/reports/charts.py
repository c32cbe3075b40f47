"""Movie rankings by genre, month, weighted rating and audience growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    struct,
    try_divide,
)

from starhouse.functions.dates import get_latest_rating_date, month_start
from starhouse.functions.genres import distinct_genres
from starhouse.functions.ratings import (
    MIN_VOTES,
    is_vote,
    mean_from_totals,
    rounded_mean,
)
from starhouse.operators.ranking import add_row_number, top_k, top_k_per_group
from starhouse.reports.movies import movie_votes
from starhouse.scratch import materialize


def top_movies_per_genre(
    facts: DataFrame, movies: DataFrame, limit: int = 10, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the top-rated movies in each genre."""
    candidates = (
        movie_votes(facts)
        .filter(col("votes") >= min_votes)
        .withColumn("avg_rating", mean_from_totals("vote_sum", "votes"))
        .join(movies, "movie_id")
        .withColumn("genre", explode(distinct_genres()))
    )
    order_by = [desc("avg_rating"), desc("votes"), "movie_id"]
    return top_k_per_group(candidates, ["genre"], order_by, limit).select(
        "genre", "place", "movie_id", "title", "votes", "avg_rating"
    )


def monthly_chart(facts: DataFrame, movies: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's most-voted movies with their overall rank in the previous month.

    To avoid ranking a whole month, the previous rank counts the movies that sort at or before
    the given one, and may exceed ``limit``. The chart has at most ``limit`` rows per calendar
    month, so it is safe to broadcast.
    """
    join_keys = ["month_start", "movie_id"]
    monthly_stats = (
        facts.filter(is_vote())
        .groupBy(month_start().alias("month_start"), "movie_id")
        .agg(count("*").alias("votes"), rounded_mean("rating").alias("avg_rating"))
        .join(movies.select("movie_id"), "movie_id")
    )
    monthly_stats = materialize(monthly_stats, "monthly-votes")
    order_by = [-col("votes"), -col("avg_rating"), col("movie_id")]
    chart = top_k_per_group(monthly_stats, ["month_start"], order_by, limit)

    previous_month = monthly_stats.select(
        add_months("month_start", 1).alias("month_start"),
        "movie_id",
        struct(*order_by).alias("standing"),
    )
    previous_sort_keys = previous_month.join(broadcast(chart), join_keys, "left_semi")
    previous_ranks = (
        previous_month.select("month_start", col("standing").alias("rival"))
        .join(broadcast(previous_sort_keys), "month_start")
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(count("*").alias("previous_place"))
    )
    chart = chart.join(previous_ranks, join_keys, "left")
    return movies.join(broadcast(chart), "movie_id").select(
        "month_start",
        "place",
        "movie_id",
        "title",
        "votes",
        "avg_rating",
        "previous_place",
    )


def weighted_ranking(
    facts: DataFrame, movies: DataFrame, prior_votes: int = 10
) -> DataFrame:
    """Rank all movies by Bayesian average, adding ``prior_votes`` votes at the global mean."""
    catalog = movies.join(movie_votes(facts), "movie_id", "left").fillna(
        0, ["votes", "vote_sum"]
    )
    global_mean = catalog.agg(try_divide(F.sum("vote_sum"), F.sum("votes"))).scalar()
    score = (col("vote_sum") + prior_votes * global_mean) / (col("votes") + prior_votes)
    scored = catalog.select(
        "movie_id", "title", "votes", F.round(score, 4).alias("score")
    )
    ranked = add_row_number(scored, [desc("score"), desc("votes"), "movie_id"], "place")
    return ranked.dropna(subset="score")


def trending_movies(
    facts: DataFrame,
    movies: DataFrame,
    days: int = 30,
    limit: int = 50,
    smoothing: int = 10,
) -> DataFrame:
    """Return the top movies by distinct-user growth between the last two ``days``-day periods.

    ``smoothing`` is added to both user counts so that small changes, such as from one user to
    three, do not register as trends.
    """
    # A literal date is pushed down to the scan, which then skips data outside the two periods.
    latest_date = get_latest_rating_date(facts)
    is_recent = col("rating_date") > date_sub(latest_date, days)
    growth = (col("recent_users") + smoothing) / (col("earlier_users") + smoothing)
    movie_growth = (
        facts.filter(col("rating_date") > date_sub(latest_date, 2 * days))
        .select("movie_id", "user_id", is_recent.alias("recent"))
        .distinct()
        .groupBy("movie_id")
        .agg(
            count_if("recent").alias("recent_users"),
            count_if(~col("recent")).alias("earlier_users"),
        )
        .filter("recent_users > 0")
        .join(movies, "movie_id")
        .select(
            "movie_id", "title", "recent_users", "earlier_users", growth.alias("growth")
        )
    )
    return top_k(
        movie_growth, [desc("growth"), desc("recent_users"), "movie_id"], limit
    )
