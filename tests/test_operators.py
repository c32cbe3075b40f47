"""Tests for the merge, ranking, salted join and sequence operators."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starhouse.operators import merge, ranking, sequences, skew
from starhouse.sources.parquet import create_small_df
from tests.compare import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture
def stored(spark):
    return create_small_df(spark, "id int, value string", [(1, "kept"), (2, "old")])


@pytest.fixture
def batch(spark):
    rows = [(3, "last", 9), (2, "first", 1), (3, None, 2), (2, None, 8)]
    return create_small_df(
        spark, "id int, value string, arrival int", rows
    ).repartition(3)


def test_upsert_keeps_latest_row_even_if_value_is_null(stored, batch):
    merged_df = merge.upsert(stored, batch, ["id"], ["arrival"])
    assert_same_rows(merged_df, [(1, "kept"), (2, None), (3, "last")])


def test_insert_keeps_earliest_row_per_new_key(stored, batch):
    assert_same_rows(
        merge.get_rows_to_insert(stored, batch, ["id"], ["arrival"]), [(3, None, 2)]
    )
    assert_same_rows(merge.find_new_keys(stored, batch, ["id"]), [(3,)])


def test_find_new_keys_filters_large_target_with_broadcast_semi_join(spark):
    new_keys_df = merge.find_new_keys(
        spark.range(5_000_000), spark.range(-2, 2), ["id"]
    )
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(new_keys_df)
    assert_same_rows(new_keys_df, [(-2,), (-1,)])


def test_top_k_is_ordered_and_avoids_global_sort(spark):
    top_df = ranking.top_k(spark.range(100).repartition(5), [desc("id")], 3)
    assert rows_of(top_df) == [(1, 99), (2, 98), (3, 97)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_top_k_per_group_limits_each_group_before_the_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["group"], [desc("id")], 2)
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_top_k_rejects_limit_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_k(spark.range(1), ["id"], 0)


def test_running_totals_continue_across_range_partitions(spark):
    group_sizes = {0: 3, 1: 700, 2: 1, 3: 296}
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    unordered_df = create_small_df(
        spark, "group int, n int", random.Random(1).sample(rows, len(rows))
    )
    totals_df = ranking.add_running_total(
        unordered_df, col("n"), ["n"], "total", group=["group"]
    )
    expected = [
        (group, n, total)
        for group, size in group_sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    ]
    assert_same_rows(totals_df, expected)


def make_skewed_df(spark):
    """Build a 3,000-row DataFrame where a third of the keys are 7 and a third are null."""
    return spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_regular_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark)
    lookup_df = shuffling_spark.range(1_000).selectExpr(
        "id div 2 AS key", "id AS value"
    )
    assert not skew.can_broadcast(lookup_df)
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how),
        rows_of(df.join(lookup_df, "key", how)),
    )


def test_salting_splits_and_replicates_only_hot_keys(spark):
    salting_plan = skew.SaltingPlan.measure(make_skewed_df(spark), ["key"])
    group_sizes_df = (
        salting_plan.spread(make_skewed_df(spark))
        .groupBy(*salting_plan.join_keys)
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 100
    replica_counts_df = (
        salting_plan.replicate(spark.range(100).toDF("key")).groupBy("key").count()
    )
    assert rows_of(replica_counts_df.filter("count > 1").select("key")) == [(7,)]


def test_small_lookup_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        skew.lookup_join(make_skewed_df(spark), spark.range(9).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert skew.SALT_COLUMN not in plan


def test_salted_join_matches_keys_of_different_types(shuffling_spark):
    lookup_df = shuffling_spark.range(9).selectExpr("int(id) AS key")
    assert (
        skew.lookup_join(make_skewed_df(shuffling_spark), lookup_df, ["key"])
        .filter("key = 7")
        .count()
        == 1_000
    )


@pytest.mark.parametrize("other_users", [0, 200], ids=["hot", "ordinary"])
def test_gap_equal_to_timeout_continues_session(spark, other_users):
    events = [(0, time) for time in (-11, -1, 0, 0, 10, 21, 29, 39, 60)]
    events += [(user + 1, 5) for user in range(other_users)]
    events_df = create_small_df(spark, "user bigint, time bigint", events)
    sessions_df = sequences.sessionize(
        events_df, ["user"], "time", 10, count("*").alias("events")
    )
    expected = [(0, 1, -11, 10, 5), (0, 2, 21, 39, 3), (0, 3, 60, 60, 1)]
    assert_same_rows(sessions_df.filter("user = 0"), expected)


@pytest.mark.parametrize("other_keys", [1, 200], ids=["hot", "ordinary"])
def test_consecutive_events_are_paired_across_time_buckets(spark, other_keys):
    timestamps = [-1, 0, 5, 86_399, 86_400, 900_000]
    rows = [(1, time, 0) for time in timestamps] + [
        (key + 2, 3, 0) for key in range(other_keys)
    ]
    events_df = create_small_df(spark, "key int, time bigint, value int", rows)
    pairs_df = sequences.pair_consecutive_events(events_df, ["key"], "time", "value")
    assert_same_rows(
        pairs_df.selectExpr("earlier.time AS a", "later.time AS b"),
        pairwise(timestamps),
    )
