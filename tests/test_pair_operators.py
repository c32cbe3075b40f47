"""Tests that compare the optimized pair-finding operators with brute-force results."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from starhouse.operators.components import connected_components
from starhouse.operators.edit_distance import find_one_edit_pairs
from starhouse.operators.set_similarity import find_jaccard_pairs
from starhouse.operators.skew import many_to_many_join
from starhouse.sources.parquet import create_small_df
from tests.compare import assert_same_rows, rows_of

ENTRY_SCHEMA = "basket bigint, item bigint, weight double"


def test_many_to_many_join_spreads_high_fanout_key_across_partitions(shuffling_spark):
    df = shuffling_spark.range(40_000).selectExpr("if(id < 800, 0, id) AS key", "id")
    pairs_df = many_to_many_join(df, df.withColumnRenamed("id", "other"), ["key"])
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 800**2 + 39_200
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    token_sets = [{0, *rng.sample(range(14), rng.randrange(1, 11))} for _ in range(60)]
    token_sets += [
        token_sets[-1],
        set(range(900)),
        set(range(300, 1_200)),
        set(range(900)),
    ]
    rows = [(n, token) for n, tokens in enumerate(token_sets) for token in tokens]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
    tokens_df = create_small_df(spark, "id bigint, token bigint", rows)
    assert_same_rows(find_jaccard_pairs(tokens_df, threshold, min_size=3), expected)


def test_edit_distance_join_matches_brute_force(spark):
    alphabet = "ab\N{PERFORMING ARTS}"
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(alphabet, repeat=length)
    ]

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:n] + b[n + 1 :] == a for n in range(len(b)))

    expected = [(a, b) for a, b in combinations(texts, 2) if is_one_edit_apart(a, b)]
    long_pair = ("xy" * 30_000, "xy" * 29_999 + "xzy")
    texts_df = create_small_df(
        spark, "id bigint, text string", enumerate([*texts, *long_pair])
    )
    pairs_df = find_one_edit_pairs(texts_df, "id", "text").select("text_a", "text_b")
    assert_same_rows(pairs_df, [*expected, long_pair])


def test_connected_components_handles_long_chains(spark):
    edges = [(n, n + 1) for n in range(400) if n != 250] + [(900, 900)]
    labels = dict(
        rows_of(
            connected_components(create_small_df(spark, "a bigint, b bigint", edges))
        )
    )
    assert labels == {n: labels[0 if n <= 250 else 400] for n in range(401)}
    assert labels[0] <= 250 < labels[400]


def make_unit_vectors(spark, count):
    rng = np.random.default_rng(5)
    points = (
        rng.normal(size=(9, 6))[np.arange(count) % 9] + rng.normal(size=(count, 6)) / 2
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return points, create_small_df(
        spark, "id bigint, vector array<double>", enumerate(points.tolist())
    )
