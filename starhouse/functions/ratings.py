"""Predicates and aggregates for ratings, votes and likes, including rounded means.

A *fact* is any stored row. Its rating is *known* unless it is null or NaN. It is a *vote* if
the rating is between 0 and 5, and a *like* if it is between 4 and 5 (both inclusive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    isnan,
    lit,
    try_divide,
    when,
)

MIN_STARS = 0
MAX_STARS = 5
MIN_LIKE_STARS = 4

# Minimum number of votes for a movie, title or genre to be ranked.
MIN_VOTES = 10


def rating_nan_to_null(name: str = "rating") -> Column:
    """Convert NaN ratings to null so aggregates skip them."""
    return when(~isnan(name), col(name))


def is_vote(name: str = "rating") -> Column:
    """Check whether the rating is in range. NaN fails because Spark orders it above all numbers."""
    return col(name).between(MIN_STARS, MAX_STARS)


def is_invalid_rating(name: str = "rating") -> Column:
    """Check whether the rating is null, NaN or out of range. The result is never null."""
    return ~coalesce(is_vote(name), lit(False))


def vote_rating(name: str = "rating") -> Column:
    """Return the rating if it is a vote, otherwise null."""
    return when(is_vote(name), col(name))


def is_like(name: str = "rating") -> Column:
    """Check whether the rating counts as a like."""
    return col(name).between(MIN_LIKE_STARS, MAX_STARS)


def floor_to_half_star(name: str = "rating") -> Column:
    """Round the rating down to a multiple of 0.5."""
    return floor(col(name) * 2) / 2


def rounded_mean(rating: Column | str, scale: int = 2) -> Column:
    """Aggregate the mean, rounding half away from zero; return null if there are no values."""
    return F.round(avg(rating), scale)


def mean_from_totals(
    total: Column | str, count: Column | str, scale: int = 2
) -> Column:
    """Compute ``rounded_mean`` from a sum and a count, which are additive, unlike means."""
    return F.round(try_divide(total, count), scale)


def rating_totals() -> list[Column]:
    """Return aggregates for all facts (``ratings``) and known ratings (``rated``, ``rating_sum``)."""
    return [
        F.count("*").alias("ratings"),
        F.count(rating_nan_to_null()).alias("rated"),
        F.sum(rating_nan_to_null()).alias("rating_sum"),
    ]


def merged_rating_totals() -> list[Column]:
    """Return aggregates that roll up partial ``rating_totals``."""
    return [F.sum(name).alias(name) for name in ("ratings", "rated", "rating_sum")]


def vote_totals() -> list[Column]:
    """Return aggregates for the vote count (``votes``) and sum (``vote_sum``)."""
    return [
        F.count(vote_rating()).alias("votes"),
        F.sum(vote_rating()).alias("vote_sum"),
    ]


def merged_vote_totals() -> list[Column]:
    """Return aggregates that roll up partial ``vote_totals``."""
    return [F.sum(name).alias(name) for name in ("votes", "vote_sum")]
