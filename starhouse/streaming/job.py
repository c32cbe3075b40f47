"""Base class and helpers for streaming jobs: startup, checkpoint recovery and deduplication."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by
from pyspark.sql.streaming import StreamingQuery

from starhouse.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions

# Arbitrarily late ratings are accepted, so no watermark evicts state and it must be kept off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under ``root``.

    Spark retries the last micro-batch after a failure, so ``apply`` must be idempotent. Rows may
    be in any order within a micro-batch, but must be published in ``row_id`` order across them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream and write the results."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.apply)
        )
        partition_conf = {
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark))
        }
        with _temporary_conf_defaults(self.spark, _STATE_DEFAULTS | partition_conf):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all data available since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset config keys while a starting query copies the session config."""
    with _START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Emit each key once, in its first micro-batch, with ``value_cols`` from its lowest ``row_id``.

    ``dropDuplicates`` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    An aggregation avoids both, but re-emits a key whenever it recurs. The micro-batch timestamp,
    which Spark logs and reuses on a retry, identifies the first occurrence.
    """
    first_values = [min_by(name, "row_id").alias(name) for name in value_cols]
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_seen") == F.max("_seen")).alias("_first"), *first_values)
        .filter("_first")
        .drop("_first")
    )
