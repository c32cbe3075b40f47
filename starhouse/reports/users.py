"""User behaviour reports: profiles, genre affinity, sessions and cohort retention.

Facts are aggregated by day, month, time bucket or genre before any window function is applied.
Even for highly active users, window partitions are bounded by the number of periods or genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    first,
    lag,
    month,
    posexplode,
    struct,
    unix_date,
    year,
)

from starhouse.functions.dates import month_start
from starhouse.functions.genres import named_genres
from starhouse.functions.numbers import zero_if_null
from starhouse.functions.ratings import (
    is_vote,
    mean_from_totals,
    rounded_mean,
    vote_rating,
    vote_totals,
)
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.sequences import sessionize
from starhouse.operators.skew import lookup_join, treat_hot_keys_apart
from starhouse.schemas import FACT_KEY

SESSION_GAP_SECONDS = 1_800


def profiles(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute activity and rating statistics for every user in either ``users`` or ``facts``."""
    rating_stats = (
        facts.groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("facts"),
            F.max("rating_ts").alias("last_ts"),
            *vote_totals(),
        )
        .groupBy("user_id")
        .agg(
            F.sum("facts").alias("facts"),
            count("*").alias("movies"),
            F.max(struct("last_ts", "movie_id"))["movie_id"].alias("last_movie_id"),
            mean_from_totals(F.sum("vote_sum"), F.sum("votes")).alias("avg_rating"),
        )
    )
    # Gaps and islands: date minus row number is constant within a streak of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("user_id").orderBy("rating_date")
    )
    activity = (
        facts.select("user_id", "rating_date")
        .distinct()
        .withColumn("streak", unix_date("rating_date") - row_number)
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"), F.min("rating_date").alias("began"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.min("began").alias("first_date"),
            F.max(date_add("began", col("days").cast("int") - 1)).alias("last_date"),
            F.max("days").alias("longest_streak"),
        )
    )
    return users.join(rating_stats.join(activity, "user_id"), "user_id", "full").select(
        "user_id",
        *map(zero_if_null, ("facts", "movies", "active_days")),
        "first_date",
        "last_date",
        "last_movie_id",
        "avg_rating",
        zero_if_null("longest_streak"),
    )


def genre_affinity(facts: DataFrame, movies: DataFrame, limit: int = 3) -> DataFrame:
    """Return each user's most-voted genres with their mean rating and share of the user's votes."""
    catalog = movies.select("movie_id", named_genres().alias("genres"))
    # Count each vote only under its first genre to avoid double counting after the explode.
    user_votes = F.sum("as_first_genre").over(Window.partitionBy("user_id"))
    order_by = [desc("votes"), desc("avg_rating"), "genre"]

    def get_top_genres(df: DataFrame) -> DataFrame:
        affinities = (
            df.select("user_id", "rating", posexplode("genres").alias("index", "genre"))
            .groupBy("user_id", "genre")
            .agg(
                count("*").alias("votes"),
                rounded_mean("rating").alias("avg_rating"),
                count_if(col("index") == 0).alias("as_first_genre"),
            )
            .withColumn("vote_share", col("votes") / user_votes)
        )
        return top_k_per_group(affinities, ["user_id"], order_by, limit).select(
            "user_id", "place", "genre", "votes", "avg_rating", "vote_share"
        )

    votes = facts.filter(is_vote()).select(*FACT_KEY, "rating")
    enriched = lookup_join(votes, catalog, ["movie_id"])
    return treat_hot_keys_apart(enriched, ["user_id"], get_top_genres, like=votes)


def sessions(facts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's ratings, splitting on inactivity gaps longer than ``gap_seconds``."""
    return sessionize(
        facts.select(*FACT_KEY, "rating"),
        ["user_id"],
        "rating_ts",
        gap_seconds,
        count("*").alias("facts"),
        count_distinct("movie_id").alias("movies"),
        rounded_mean(vote_rating()).alias("avg_rating"),
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute retention by cohort month and months since first activity.

    ``returned_users`` counts users who reactivated after at least one inactive month.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    return (
        facts.select("user_id", month_start().alias("month"))
        .distinct()
        .withColumn("month_no", year("month") * 12 + month("month"))
        .select(
            first("month").over(user_window).alias("cohort_month"),
            (col("month_no") - first("month_no").over(user_window)).alias(
                "months_since"
            ),
            (col("month_no") - lag("month_no").over(user_window) > 1).alias("returned"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_users"),
            count_if("returned").alias("returned_users"),
        )
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_users",
            "cohort_users",
            (col("active_users") / col("cohort_users")).alias("retention"),
            "returned_users",
        )
    )
