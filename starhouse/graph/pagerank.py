"""Score movie influence with PageRank on the graph of users and the movies they like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from starhouse.graph.bipartite import RatingGraph
from starhouse.scratch import materialize
from starhouse.similarity.movies import likes

# A longer lineage costs more to plan, and to recompute after a failure, than writing a checkpoint.
CHECKPOINT_INTERVAL = 4


def movie_pagerank(
    facts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each liked movie's ``fans`` and ``score`` after ``iterations`` synchronous updates.

    Movie scores depend only on the previous iteration's user scores, and vice versa. Each
    iteration therefore computes only the side of the graph that feeds the final movie scores.
    """
    with RatingGraph(likes(facts)) as graph:
        node_counts = graph.links.agg(
            count_distinct("user_id"), count_distinct("movie_id")
        ).first()
        uniform_score = 1 / max(sum(node_counts), 1)
        initial_key = "user_id" if iterations % 2 else "movie_id"
        nodes = graph.links.groupBy(initial_key).agg(
            count("*").alias("fans"), lit(uniform_score).alias("score")
        )
        score = (1 - damping) * uniform_score + damping * F.sum(
            col("score") / col("fans")
        )
        for remaining in reversed(range(iterations)):
            propagate = graph.to_users if remaining % 2 else graph.to_movies
            nodes = propagate(nodes, count("*").alias("fans"), score.alias("score"))
            if remaining % CHECKPOINT_INTERVAL == 0:
                nodes = materialize(nodes, "pagerank")
        return nodes
