"""Emit one alert per movie when it reaches the vote threshold for the rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    struct,
)

from starhouse.functions.ratings import MIN_VOTES
from starhouse.operators.merge import first_per_key
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.scratch import cached
from starhouse.streaming.job import StreamJob
from starhouse.streaming.sinks import LogTable, StateTable

_STATE_SCHEMA = (
    "movie_id bigint, stored_facts bigint, votes bigint, "
    "counted array<struct<user_id:bigint,rating_ts:bigint>>"
)
_ALERT_SCHEMA = (
    "movie_id bigint, stored_facts bigint, "
    "row_id bigint, batch_no int, user_id bigint, rating_ts bigint"
)


class ThresholdAlerts(StreamJob):
    """Alerts on the rating that brings a movie to ``threshold``, including existing ``facts``.

    Deduplication is only needed below the threshold, so state has at most that many keys per movie.
    """

    def __init__(self, facts: DataFrame, root: str, threshold: int = MIN_VOTES) -> None:
        super().__init__(facts.sparkSession, root)
        self._threshold = threshold
        self._tallies = StateTable(self.spark, f"{root}/tallies", _STATE_SCHEMA)
        self._alerts = LogTable(self.spark, f"{root}/alerts", _ALERT_SCHEMA)
        if not self._tallies.exists():
            self._tallies.seed(self._stored_tallies(facts))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._tallies.before(batch_id)
        vote_key = struct("user_id", "rating_ts")
        valid_votes = batch_df.dropna(subset=FACT_KEY).select(
            *FACT_KEY, "row_id", "batch_no"
        )
        new_votes = (
            lookup_join(valid_votes, state, ["movie_id"], "left")
            .fillna(0, ["stored_facts", "votes"])
            .withColumn("counted", coalesce("counted", array()))
            .filter(
                (col("votes") < self._threshold) & ~array_contains("counted", vote_key)
            )
        )
        deduplicated_votes = first_per_key(new_votes, FACT_KEY, ["row_id"])
        running_counts = (
            top_k_per_group(
                deduplicated_votes, ["movie_id"], ["row_id"], self._threshold
            )
            .withColumn("votes", col("votes") + col("place"))
            .filter(col("votes") <= self._threshold)
        )
        updated_state = running_counts.groupBy("movie_id", "stored_facts").agg(
            F.max("votes").alias("votes"),
            concat(first("counted"), collect_list(vote_key)).alias("counted"),
        )
        with cached(running_counts):
            self._alerts.append(
                batch_id, running_counts.filter(col("votes") == self._threshold)
            )
            unchanged_state = state.join(updated_state, "movie_id", "left_anti")
            self._tallies.commit(batch_id, unchanged_state.unionByName(updated_state))

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._alerts.read()

    def _stored_tallies(self, facts: DataFrame) -> DataFrame:
        counts = facts.groupBy("movie_id").agg(count("*").alias("votes"))
        below_threshold = counts.filter(col("votes") < self._threshold)
        vote_keys = (
            lookup_join(facts.select(*FACT_KEY), below_threshold, ["movie_id"])
            .groupBy("movie_id")
            .agg(collect_list(struct("user_id", "rating_ts")).alias("counted"))
        )
        return counts.join(vote_keys, "movie_id", "left").withColumn(
            "stored_facts", col("votes")
        )
