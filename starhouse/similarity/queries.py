"""Entry points that run the similarity jobs on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.similarity import users
from starhouse.sources.tables import Tables


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of rated movies have a Jaccard similarity of at least 0.5."""
    return users.find_similar_users(Tables(spark, data_dir).facts)
