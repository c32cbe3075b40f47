"""Replay historical rows through a streaming job to backfill it or test checkpoint recovery."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from starhouse.streaming.job import StreamJob

REPLAY_CHUNKS = 2


def instalments(
    rows: DataFrame, order: str, count: int = REPLAY_CHUNKS
) -> list[Column]:
    """Return range filters on ``order`` that yield up to ``count`` similarly sized chunks."""
    if count < 2:
        return [lit(True)]
    fractions = [i / count for i in range(1, count)]
    quantiles = rows.agg(percentile_approx(order, fractions, 100)).first()[0] or []
    bounds = [lit(False), *(col(order) <= q for q in sorted(set(quantiles))), lit(True)]
    return [~lower & upper for lower, upper in pairwise(bounds)]


def publish(rows: DataFrame, input_dir: str) -> DataFrame:
    """Append ``rows`` to ``input_dir`` and return a streaming DataFrame over that directory."""
    rows.write.parquet(input_dir, mode="append")
    return rows.sparkSession.readStream.schema(rows.schema).parquet(input_dir)


def replay(rows: DataFrame, job: StreamJob, count: int = REPLAY_CHUNKS) -> None:
    """Replay ``rows`` in ``row_id`` order, restarting the job between chunks."""
    for chunk_filter in instalments(rows, "row_id", count):
        job.drain(publish(rows.filter(chunk_filter), f"{job.root}/inbox"))
