"""Detect account pairs that repeatedly rate the same movies identically at nearly the same time.

A full self-join of co-voters would explode on popular movies or during vote bursts, so candidates
are generated with prefix filtering. A pair needs ``min_movies`` matches, so each user's
``min_movies - 1`` highest-traffic movies can be deferred. A qualifying pair's lowest-traffic match
is deferred by neither user, so no pair is missed. Deferred movies are checked only for candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    struct,
    when,
)

from starhouse.functions.dates import time_slot
from starhouse.functions.ratings import is_vote
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.reshape import build_pair_lookups, symmetrize_pairs
from starhouse.operators.sequences import aggregate_by_time_slot
from starhouse.operators.skew import (
    lookup_join,
    lookup_join_many,
    many_to_many_join,
    treat_hot_keys_apart,
)
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize

_CELL_KEYS = ["movie_id", "rating", "cell"]
_PAIR_KEYS = ["user_id_a", "user_id_b"]


def lockstep_raters(
    facts: DataFrame, window_seconds: int = 900, min_movies: int = 5
) -> DataFrame:
    """Find user pairs with equal votes within ``window_seconds`` on ``min_movies`` or more."""
    votes = facts.filter(is_vote())
    spans = _flag_high_traffic_movies(
        _get_shared_cell_spans(votes, window_seconds), min_movies
    )
    matches = materialize(_find_candidate_matches(spans, window_seconds), "matches")
    pairs = (
        matches.union(
            _find_deferred_matches(
                matches.select(*_PAIR_KEYS).distinct(), spans, window_seconds
            )
        )
        .groupBy(*_PAIR_KEYS)
        .agg(count_distinct("movie_id").alias("matched_movies"))
        .filter(col("matched_movies") >= min_movies)
    )
    pairs = materialize(pairs, "pairs")

    paired_users = pairs.select(explode(array(*_PAIR_KEYS)).alias("user_id")).distinct()
    movie_counts = (
        lookup_join(votes.select(*FACT_KEY), paired_users, ["user_id"])
        .groupBy("user_id")
        .agg(count_distinct("movie_id").alias("movies"))
    )
    return lookup_join_many(pairs, build_pair_lookups(movie_counts, "user_id")).select(
        *_PAIR_KEYS, "matched_movies", "movies_a", "movies_b"
    )


def _get_shared_cell_spans(votes: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate each user's equal votes into a span per time slot, in cells with multiple users.

    A cell covers two consecutive slots, so any two matching votes share at least one cell.
    """
    slot = time_slot(window_seconds)
    cell_votes = votes.select(
        *FACT_KEY, "rating", explode(array(slot, slot + 1)).alias("cell")
    )

    def build_spans(shared_votes: DataFrame) -> DataFrame:
        return aggregate_by_time_slot(
            shared_votes, [*_CELL_KEYS, "user_id"], "rating_ts", window_seconds
        )

    def build_with_window(rows: DataFrame) -> DataFrame:
        cell_window = Window.partitionBy(*_CELL_KEYS)
        is_shared = F.min("user_id").over(cell_window) < F.max("user_id").over(
            cell_window
        )
        return build_spans(rows.withColumn("shared", is_shared).filter("shared"))

    def build_with_join(rows: DataFrame) -> DataFrame:
        cells = rows.groupBy(*_CELL_KEYS).agg(
            (F.min("user_id") < F.max("user_id")).alias("shared")
        )
        return build_spans(lookup_join(rows, cells.filter("shared"), _CELL_KEYS))

    spans = treat_hot_keys_apart(
        cell_votes,
        ["movie_id", "cell"],
        ordinary=build_with_window,
        hot=build_with_join,
    )
    return materialize(spans.drop("slot"), "spans")


def _flag_high_traffic_movies(spans: DataFrame, min_movies: int) -> DataFrame:
    """Flag each user's highest-traffic movies as ``held_back``; drop users with too few movies."""
    join_costs = (
        spans.groupBy(*_CELL_KEYS)
        .count()
        .groupBy("movie_id")
        .agg(F.sum(col("count") ** 2).alias("pairings"))
        .select("movie_id", struct("pairings", "movie_id").alias("crowding"))
    )
    join_costs = materialize(join_costs, "crowding")
    user_movies = lookup_join(
        spans.select("user_id", "movie_id").distinct(), join_costs, ["movie_id"]
    )
    cutoffs = (
        top_k_per_group(user_movies, ["user_id"], [desc("crowding")], min_movies)
        .filter(col("place") == min_movies)
        .select("user_id", col("crowding").alias("most_open"))
    )
    enriched = lookup_join_many(
        spans, [(materialize(cutoffs), ["user_id"]), (join_costs, ["movie_id"])]
    )
    is_deferred = col("crowding") > col("most_open")
    return materialize(
        enriched.select(*spans.columns, is_deferred.alias("held_back")), "spans"
    )


def _find_candidate_matches(spans: DataFrame, window_seconds: int) -> DataFrame:
    """Return distinct (user pair, movie) matches on movies deferred by neither user."""
    prefix_spans = spans.filter("NOT held_back")
    return (
        many_to_many_join(
            _suffix_non_key_columns(prefix_spans, "_a"),
            _suffix_non_key_columns(prefix_spans, "_b"),
            _CELL_KEYS,
        )
        .filter(
            _spans_within_window(window_seconds) & (col("user_id_a") < col("user_id_b"))
        )
        .select(*_PAIR_KEYS, "movie_id")
        .distinct()
    )


def _find_deferred_matches(
    candidates: DataFrame, spans: DataFrame, window_seconds: int
) -> DataFrame:
    """Return the candidate pairs' matches on movies deferred by either user.

    Each check probes from the user with fewer spans on that movie. Otherwise an account that
    votes on it continuously would have all its spans rescanned for every pair it belongs to.
    """
    span_counts = spans.groupBy("user_id", "movie_id", "held_back").count()
    deferred = lookup_join(
        symmetrize_pairs(candidates, *_PAIR_KEYS),
        _suffix_non_key_columns(span_counts.filter("held_back"), "_a"),
        [_PAIR_KEYS[0]],
    )
    a_has_fewer = col("count_a") <= col("count_b")
    checks = lookup_join(
        deferred, _suffix_non_key_columns(span_counts, "_b"), ["user_id_b", "movie_id"]
    ).select(
        when(a_has_fewer, col("user_id_a"))
        .otherwise(col("user_id_b"))
        .alias("user_id_a"),
        when(a_has_fewer, col("user_id_b"))
        .otherwise(col("user_id_a"))
        .alias("user_id_b"),
        "movie_id",
    )
    probes = lookup_join(
        _suffix_non_key_columns(spans, "_a"),
        materialize(checks, "checks"),
        ["user_id_a", "movie_id"],
    )
    return (
        lookup_join(
            probes, _suffix_non_key_columns(spans, "_b"), ["user_id_b", *_CELL_KEYS]
        )
        .filter(_spans_within_window(window_seconds))
        .select(least(*_PAIR_KEYS), greatest(*_PAIR_KEYS), "movie_id")
    )


def _spans_within_window(window_seconds: int) -> Column:
    """Check whether two spans have votes at most ``window_seconds`` apart.

    Spans are shorter than the window, so comparing their endpoints is sufficient.
    """
    return (
        greatest("start_ts_a", "start_ts_b") - least("end_ts_a", "end_ts_b")
        <= window_seconds
    )


def _suffix_non_key_columns(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(
        *(name if name in _CELL_KEYS else f"{name}{suffix}" for name in rows.columns)
    )
