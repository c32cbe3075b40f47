"""Account anomaly scoring, used to exclude suspect votes from rankings.

There are no labelled fake accounts to train on. Instead, each vote is measured on several signals,
and each account's mean per signal is compared with those of all other accounts. Means are smoothed
toward the global mean to limit the effect of a single outlier vote. Every signal has benign causes,
such as coincidence or niche taste, so no single signal is enough to flag an account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    tanh,
    when,
    zeroifnull,
)

from starhouse.abuse.bursts import MOVIE_DAY_KEYS, detect_burst_days
from starhouse.concurrency import run_concurrently
from starhouse.functions.dates import time_slot
from starhouse.functions.ratings import MAX_STARS, MIN_VOTES, is_vote
from starhouse.operators.skew import lookup_join, lookup_join_many
from starhouse.reports import rankings
from starhouse.scratch import materialize

SIGNALS = {
    "flood": "votes on days when the movie was flooded",
    "echo": "gives the same stars at the same time as others, more than is usual for the movie",
    "extremity": "gives the lowest or the highest stars",
    "dissent": "lies far from the movie's mean",
    "obscurity": "picks movies that few others rate",
    "repetition": "votes on the same movie again",
}

CO_VOTE_WINDOW_SECONDS = 900
SMOOTHING_VOTES = 5
MAX_SIGNAL_Z_SCORE = 4.0
SUSPECT_SCORE_THRESHOLD = 4.75


def score_accounts(
    facts: DataFrame, suspect_threshold: float = SUSPECT_SCORE_THRESHOLD
) -> DataFrame:
    """Return each voter's anomaly ``score``, ``suspect`` flag, main ``reason`` and signals.

    Each signal column holds the account's z-score relative to all accounts. The score is the
    L2 norm of the positive z-scores, each soft-capped at ``MAX_SIGNAL_Z_SCORE`` using tanh.
    """
    totals = materialize(_aggregate_signals(facts), "signals")
    global_means = totals.agg(
        *(F.sum(name) / F.sum("votes") for name in SIGNALS)
    ).first()
    deviations = totals.withColumns(
        {
            name: (col(name) - col("votes") * lit(mean))
            / (col("votes") + SMOOTHING_VOTES)
            for name, mean in zip(SIGNALS, global_means)
        }
    )
    signal_stats = deviations.agg(
        *(array(avg(name), stddev_pop(name)) for name in SIGNALS)
    ).first()
    z_scores = deviations.withColumns(
        {name: _z_score(name, *stats) for name, stats in zip(SIGNALS, signal_stats)}
    )

    capped_signals = (
        tanh(greatest(name, lit(0.0)) / MAX_SIGNAL_Z_SCORE) for name in SIGNALS
    )
    score = MAX_SIGNAL_Z_SCORE * sqrt(sum(signal**2 for signal in capped_signals))
    top_signal = greatest(
        *(struct(col(name).alias("z"), lit(name).alias("name")) for name in SIGNALS)
    )
    return z_scores.withColumn("score", score).select(
        "user_id",
        "votes",
        "score",
        (col("score") >= suspect_threshold).alias("suspect"),
        when(col("score") > 0, top_signal["name"]).alias("reason"),
        *SIGNALS,
    )


def rank_movies_excluding_suspects(
    facts: DataFrame,
    movies: DataFrame,
    scores: DataFrame,
    limit: int = 10,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Rank the top movies excluding suspect accounts, with unfiltered stats for comparison."""
    suspects = materialize(scores.filter("suspect").select("user_id"), "suspects")
    trusted_facts = lookup_join(facts, suspects, ["user_id"], "left_anti")
    overall_stats = rankings.movie_stats(
        rankings.movie_totals(facts), movies
    ).selectExpr("movie_id", "ratings AS all_ratings", "avg_rating AS all_avg_rating")
    ranking = rankings.top_movies(trusted_facts, movies, limit, min_votes)
    comparison = ranking.join(overall_stats, "movie_id")
    return comparison.select(*ranking.columns, "all_ratings", "all_avg_rating").orderBy(
        "place"
    )


def _aggregate_signals(facts: DataFrame) -> DataFrame:
    """Count ``votes`` and sum each signal per account."""
    votes = facts.filter(is_vote()).withColumn(
        "slot", time_slot(CO_VOTE_WINDOW_SECONDS)
    )
    co_vote_keys = ["movie_id", "rating", "slot"]
    co_vote_groups = (
        votes.groupBy(*co_vote_keys)
        .agg(
            count("*").alias("voices"),
            (F.min("user_id") < F.max("user_id")).alias("echoed"),
        )
        .filter("echoed")
    )
    bursts = detect_burst_days(facts).select(
        *MOVIE_DAY_KEYS, lit(True).alias("flooded")
    )
    co_vote_groups, bursts = run_concurrently(
        facts.sparkSession,
        lambda: materialize(co_vote_groups),
        lambda: materialize(bursts),
    )
    co_vote_counts = co_vote_groups.groupBy("movie_id").agg(
        F.sum("voices").alias("movie_echoes")
    )
    movie_stats = (
        votes.groupBy("movie_id")
        .agg(count("*").alias("movie_votes"), avg("rating").alias("movie_mean"))
        .join(co_vote_counts, "movie_id", "left")
    )

    lookups = [
        (co_vote_groups, co_vote_keys),
        (bursts, MOVIE_DAY_KEYS),
        (materialize(movie_stats), ["movie_id"]),
    ]
    votes = lookup_join_many(votes, lookups, "left")
    co_vote_rate = zeroifnull("movie_echoes") / col("movie_votes")
    return votes.groupBy("user_id").agg(
        count("*").alias("votes"),
        count("flooded").alias("flood"),
        (count("echoed") - F.sum(co_vote_rate)).alias("echo"),
        count_if((col("rating") <= 1) | (col("rating") == MAX_STARS)).alias(
            "extremity"
        ),
        F.sum(F.abs(col("rating") - col("movie_mean"))).alias("dissent"),
        F.sum(F.pow("movie_votes", -0.5)).alias("obscurity"),
        (count("*") - count_distinct("movie_id")).alias("repetition"),
    )


def _z_score(name: str, mean: float | None, stddev: float | None) -> Column:
    # A signal with no variance beyond floating-point noise carries no information.
    return (col(name) - mean) / stddev if stddev and stddev > 1e-9 else lit(0.0)
