"""Streaming sessionization in which late ratings can extend or merge sessions.

Spark's session windows either drop late ratings or re-emit every session in each micro-batch, and
they sort all of a user's events in one task. Here sessions are partitioned by time bucket and split
at bucket boundaries. A micro-batch rewrites only the affected buckets, and a user's events are
processed per bucket. The few partial sessions near the boundaries are merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least, lit, pmod

from starhouse.functions.dates import SECONDS_PER_DAY, time_slot
from starhouse.operators.reshape import union_all
from starhouse.operators.sequences import assign_session_numbers, aggregate_by_time_slot
from starhouse.reports.users import SESSION_GAP_SECONDS
from starhouse.schemas import FACT_KEY
from starhouse.scratch import cached
from starhouse.streaming.job import StreamJob, deduplicate_stream
from starhouse.streaming.sinks import BucketTable

_PARTIAL_SESSION_SCHEMA = (
    "user_id bigint, start_ts bigint, end_ts bigint, ratings bigint"
)


class UserSessions(StreamJob):
    """Groups each user's ratings into sessions, split by inactivity longer than ``gap_seconds``.

    ``bucket_seconds`` should roughly match a micro-batch's event-time span and must never change.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        bucket_seconds: int = SECONDS_PER_DAY,
    ) -> None:
        super().__init__(spark, root)
        self._gap = gap_seconds
        self._width = bucket_seconds
        self._pieces = BucketTable(spark, f"{root}/sessions", _PARTIAL_SESSION_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.dropna(subset=FACT_KEY), FACT_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["bucket", "user_id"]
        rating_count = count("*").alias("ratings")
        events = batch_df.withColumn("bucket", time_slot(self._width))
        with cached(
            aggregate_by_time_slot(events, keys, "rating_ts", self._gap, rating_count)
        ) as spans:
            buckets = [
                bucket for (bucket,) in spans.select("bucket").distinct().collect()
            ]
            existing = self._pieces.before(batch_id, buckets)
            existing = existing.withColumn("bucket", time_slot(self._width, "start_ts"))
            self._pieces.commit(
                batch_id, self._merged(union_all([spans, existing]), keys), buckets
            )

    def sessions(self) -> DataFrame:
        """Return the current sessions, including open ones."""
        partial_sessions = self._pieces.read()
        width = lit(self._width)
        boundary_distance = least(
            pmod("start_ts", width) + 1, width - pmod("end_ts", width)
        )
        merged = self._merged(
            partial_sessions.filter(boundary_distance <= self._gap), ["user_id"]
        )
        return partial_sessions.filter(boundary_distance > self._gap).unionByName(
            merged
        )

    def _merged(self, partial_sessions: DataFrame, keys: list[str]) -> DataFrame:
        sessions = assign_session_numbers(partial_sessions, keys, self._gap).groupBy(
            *keys, "session_no"
        )
        bounds = F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
        return sessions.agg(*bounds, F.sum("ratings").alias("ratings")).drop(
            "session_no"
        )
