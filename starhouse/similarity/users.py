"""Find users who rated mostly the same movies, indicating similar taste or duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.operators.set_similarity import find_jaccard_pairs
from starhouse.scratch import materialize


def find_similar_users(
    facts: DataFrame, threshold: float = 0.5, min_movies: int = 10
) -> DataFrame:
    """Return all user pairs whose sets of rated movies have Jaccard similarity >= ``threshold``."""
    user_movies = materialize(facts.select("user_id", "movie_id").distinct(), "rated")
    pairs = find_jaccard_pairs(user_movies, threshold, min_movies)
    return pairs.toDF("user_id_a", "user_id_b", "common_movies", "jaccard")
