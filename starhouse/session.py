"""SparkSession setup for the CLI and tests, and configuration helpers for jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several calls into the JVM for every expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the Spark UI disabled by default.

    Unspecified settings are inherited from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("starhouse").config(map=_DEFAULT_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=conf or {}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for shuffles with a fixed partition count.

    An explicit session setting takes precedence. Spark's default of 200 relies on AQE coalescing
    at runtime; as a fixed count it would overload a laptop and underutilize a large cluster.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS_KEY, None)
    cores = spark.sparkContext.defaultParallelism
    if configured:
        return int(configured)
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")
