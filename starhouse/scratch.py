"""Scratch storage for intermediate results that survives executor loss.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, so losing
an executor causes a re-read rather than a job failure. Returned DataFrames are lazy and may read
these files later, so clean up the directory by age rather than at the end of a call.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starhouse.session import is_local
from starhouse.sources.parquet import write_table


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if unset.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="starhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and lets Spark plan downstream joins from the table's actual size
    instead of an estimate.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def materialize_observed(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result with the aggregates observed during the write."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *agg_exprs), label), observation.get


def materialize_counted(rows: DataFrame, label: str = "step") -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, metrics = materialize_observed(rows, label, rows=count("*"))
    return materialized, metrics["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a ``with`` block, without truncating the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
