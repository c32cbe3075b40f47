"""Operators for time-ordered events.

A window partitioned by key is the cheapest plan, but it sends all rows of a hot key to one task.
Non-skewed keys use that plan, while hot keys are first bucketed into time slots, whose number is
bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, struct, try_subtract, when

from starhouse.functions.dates import time_slot
from starhouse.operators.skew import aggregate, lookup_join, treat_hot_keys_apart
from starhouse.scratch import materialize

_PAIRING_SLOT_SECONDS = 6 * 3_600


def aggregate_by_time_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slot_seconds: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Compute ``start_ts``, ``end_ts`` and ``agg_exprs`` for each key and time ``slot``.

    Events in a slot are less than ``slot_seconds`` apart, so a session gap of that length never
    splits a slot.
    """
    return events.groupBy(*keys, time_slot(slot_seconds, time_col).alias("slot")).agg(
        F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts"), *agg_exprs
    )


def assign_session_numbers(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_no`` per key, incrementing it after more than ``gap_seconds`` of inactivity.

    Intervals must have ``start_ts`` and ``end_ts`` columns and may overlap.
    """
    time_window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    max_previous_end = F.max("end_ts").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = try_subtract(col("start_ts"), max_previous_end) <= gap_seconds
    return (
        intervals.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(time_window).cast("int"))
        .drop("_opens")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per key and ``session_no`` with ``start_ts``, ``end_ts`` and ``agg_exprs``."""
    session_keys = [*keys, "session_no"]
    slot_keys = [*keys, "slot"]
    bounds = F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts")

    def sessionize_by_event(df: DataFrame) -> DataFrame:
        intervals = df.withColumns({"start_ts": col(time_col), "end_ts": col(time_col)})
        return (
            assign_session_numbers(intervals, keys, gap_seconds)
            .groupBy(session_keys)
            .agg(*bounds, *agg_exprs)
        )

    def sessionize_by_slot(df: DataFrame) -> DataFrame:
        slotted_events = df.withColumn("slot", time_slot(gap_seconds, time_col))
        slot_sessions = assign_session_numbers(
            aggregate(slotted_events, slot_keys, *bounds), keys, gap_seconds
        )
        slot_sessions = materialize(
            slot_sessions.select(*slot_keys, "session_no"), "slots"
        )
        session_events = materialize(
            lookup_join(slotted_events, slot_sessions, slot_keys), "numbered"
        )
        return aggregate(session_events, session_keys, *bounds, *agg_exprs)

    return treat_hot_keys_apart(
        events, keys, ordinary=sessionize_by_event, hot=sessionize_by_slot
    )


def pair_consecutive_events(
    events: DataFrame, keys: Sequence[str], time_col: str, value: str
) -> DataFrame:
    """Pair consecutive events per key, returning the keys and ``earlier`` and ``later`` structs.

    ``time_col`` must be in seconds and unique within each key.
    """
    event = struct(time_col, value)

    def pair_by_event(df: DataFrame) -> DataFrame:
        previous_event = lag(event).over(Window.partitionBy(*keys).orderBy(time_col))
        return df.select(*keys, previous_event.alias("earlier"), event.alias("later"))

    def pair_by_slot(df: DataFrame) -> DataFrame:
        slotted_events = df.withColumn(
            "slot", time_slot(_PAIRING_SLOT_SECONDS, time_col)
        )
        previous_in_slot = lag(event).over(
            Window.partitionBy(*keys, "slot").orderBy(time_col)
        )
        slot_bounds = slotted_events.groupBy(*keys, "slot").agg(
            F.min(event).alias("opening"), F.max(event).alias("closing")
        )
        last_in_previous_slot = lag("closing").over(
            Window.partitionBy(*keys).orderBy("slot")
        )
        intra_slot_pairs = slotted_events.select(
            *keys, previous_in_slot.alias("earlier"), event.alias("later")
        )
        return intra_slot_pairs.union(
            slot_bounds.select(*keys, last_in_previous_slot, "opening")
        )

    pairs = treat_hot_keys_apart(events, keys, ordinary=pair_by_event, hot=pair_by_slot)
    return pairs.filter(isnotnull("earlier"))
