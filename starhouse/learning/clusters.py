"""K-means clustering on a column of dense or sparse vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from starhouse.scratch import materialize, materialize_observed
from starhouse.session import get_shuffle_partitions


def assign_clusters(
    df: DataFrame, key_col: str, vector_col: str, clusters: int, iterations: int
) -> tuple[DataFrame, list[list[float]]]:
    """Run k-means and return the rows with a zero-based ``cluster`` column, plus the centroids.

    A vector is an array, or a struct of ``size``, ``indices`` and ``values``. Returns fewer
    clusters than requested if there are too few distinct vectors.
    """
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key_col)
    df, bounds = materialize_observed(
        partitioned_df.sortWithinPartitions(key_col),
        "points",
        low=F.min(vector_col),
        high=F.max(vector_col),
    )
    features_df = df.withColumn("features", _to_ml_vector(df, vector_col))
    if bounds["low"] == bounds["high"]:
        # MLlib fails on fewer than two distinct vectors.
        clustered_df = df.withColumn("cluster", lit(0))
        centroids = [row.features.toArray().tolist() for row in features_df.take(1)]
    else:
        model = KMeans(
            k=clusters, maxIter=iterations, predictionCol="cluster", seed=0
        ).fit(features_df)
        clustered_df = model.transform(features_df).drop("features")
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return materialize(clustered_df, "clusters"), centroids


def _to_ml_vector(df: DataFrame, vector_col: str) -> Column:
    if not isinstance(df.schema[vector_col].dataType, StructType):
        return array_to_vector(col(vector_col))
    # No built-in function creates a sparse MLlib vector, but from_json can deserialize a VectorUDT.
    udt_struct = struct(col(vector_col).withField("type", lit(0)).alias("vector"))
    return from_json(to_json(udt_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
