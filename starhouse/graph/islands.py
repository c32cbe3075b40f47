"""Find the connected components of the user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from starhouse.graph.bipartite import as_nodes
from starhouse.operators.components import connected_components
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.scratch import materialize


def find_rating_components(facts: DataFrame) -> DataFrame:
    """Label each user and movie with its component's id (the lowest movie id) and size.

    Each user is first contracted into one of their movies, leaving a smaller movie-only graph.
    """
    users = materialize(
        facts.groupBy("user_id").agg(F.min("movie_id").alias("node")), "anchors"
    )
    movies = facts.select("movie_id").distinct().withColumn("node", col("movie_id"))
    edges = lookup_join(facts.select(*FACT_KEY), users, ["user_id"]).select(
        "movie_id", "node"
    )

    nodes = lookup_join(
        as_nodes(users, movies), connected_components(edges), ["node"], "left"
    )
    nodes = nodes.select(
        "node_type", "node_id", coalesce("label", "node").alias("label")
    )
    nodes = materialize(nodes, "labels")

    is_movie = col("node_type") == "movie"
    components = nodes.groupBy("label").agg(
        F.min(when(is_movie, col("node_id"))).alias("component_id"),
        count_if(~is_movie).alias("component_users"),
        count_if(is_movie).alias("component_movies"),
    )
    return lookup_join(nodes, components, ["label"]).drop("label")
