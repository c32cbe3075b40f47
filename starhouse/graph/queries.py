"""Queries that run the graph algorithms on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.graph import core, islands, pagerank
from starhouse.sources.tables import Tables


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the influence of movies by PageRank over users and the movies they like."""
    return pagerank.movie_pagerank(Tables(spark, data_dir).facts)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; scores are not comparable across them."""
    return islands.find_rating_components(Tables(spark, data_dir).facts)


def rating_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating graph's k-core, applying the ten-vote threshold to users and movies."""
    return core.compute_k_core(Tables(spark, data_dir).facts)
