"""Tests that models are free of data leakage and that detectors find injected anomalies."""

import random
import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, when

from starhouse.abuse import accounts, lockstep
from starhouse.concurrency import run_concurrently
from starhouse.graph import core
from starhouse.learning import forecast, genres, queries, segments
from starhouse.learning.clusters import assign_clusters
from starhouse.reports.charts import trending_movies
from starhouse.sources.tables import Tables
from tests import frames
from tests.compare import assert_same_rows, rows_of
from tests.odd_tables import SECONDS_PER_DAY, make_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case tables with a spike of extra ratings on the last day."""
    tables = make_edge_case_tables()
    latest = max(tables["fact_rating"], key=lambda fact: fact[4])
    extra_facts = [
        (user, movie, 5.0, latest[3] + 1, latest[4])
        for user in range(90)
        for movie in (2, 7, 99)
    ]
    tables["fact_rating"] = extra_facts + tables["fact_rating"]
    return write_tables(tmp_path_factory.mktemp("future"), tables)


@pytest.mark.parametrize(
    "job, keys, learned",
    [
        (queries.user_lapse_prediction, ["user_id"], "lapse_probability"),
        (queries.genre_volume_forecast, ["genre", "rating_date"], "forecast"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, folders, other_future, job, keys, learned
):
    results = run_concurrently(
        spark, *(partial(job, spark, path) for path in (folders["odd"], other_future))
    )
    baseline, perturbed = (
        df.toArrow().to_pandas().set_index(keys)[learned] for df in results
    )
    assert len(baseline) > 20
    assert list(perturbed[baseline.index]) == pytest.approx(list(baseline), abs=1e-4)


def test_movie_genre_labels_do_not_leak_into_own_prediction(spark, folders):
    tables = Tables(spark, folders["odd"])

    def predict_with_labels(labels):
        relabelled = when(col("movie_id") == 1, labels).otherwise(col("genres"))
        predictions_df = genres.predict_genres(
            tables.facts, tables.movies.withColumn("genres", relabelled)
        )
        return predictions_df.where("movie_id = 1").first().predicted_genre

    variants = [
        partial(predict_with_labels, labels)
        for labels in (None, "Drama", "Noir|Féerie", "Unheard of")
    ]
    assert len(set(run_concurrently(spark, *variants))) == 1


def test_identical_vectors_form_one_cluster(spark):
    points_df = spark.range(3).withColumn("vector", lit([1.0, 2.0]))
    assignments_df, centroids = assign_clusters(
        points_df, "id", "vector", clusters=8, iterations=5
    )
    assert rows_of(assignments_df.select("cluster")) == [(0,)] * 3
    assert centroids == [[1.0, 2.0]]


def test_k_core_prunes_iteratively_on_a_shrinking_edge_set(spark, monkeypatch):
    materialized_edges = frames.spy(monkeypatch, core, "materialize_counted")
    chain = [(user, user + step, 3.0, 0) for user in range(30) for step in range(3)]
    biclique = [
        (user, movie, 3.0, 0) for user in (-1, -2, -3) for movie in (-1, -2, -3)
    ]
    core_df = core.compute_k_core(
        frames.facts(spark, [*chain, *biclique, (-1, 0, 3.0, 0)]), min_links=3
    )
    expected = [
        (node_type, node, 3, 3)
        for node_type in ("user", "movie")
        for node in (-1, -2, -3)
    ]
    assert_same_rows(core_df, [("user", -1, 3, 4), *expected[1:]])
    edge_counts = [count for _, count in materialized_edges]
    assert len(edge_counts) > 2 and edge_counts == sorted(edge_counts, reverse=True)


def test_segmentation_handles_high_cardinality_genres(spark, tmp_path):
    movies = [(m, None, f"Side {m % 2}|Stray {m}") for m in range(1_500)]
    ratings = [(user, user + 100 * n, 4.0, 0) for user in range(100) for n in range(12)]
    tables = frames.facts(spark, ratings), frames.movies(spark, movies)
    users_df = segments.segment_users_by_genre(
        *tables, f"{tmp_path}/summary", segments=2
    )
    assert users_df.selectExpr("user_id % 2", "segment").distinct().count() == 2
    summary = spark.read.parquet(f"{tmp_path}/summary").groupBy("segment", "users")
    assert_same_rows(summary.sum("mean_share"), [(0, 50, 1.0), (1, 50, 1.0)])


def test_coordinated_fake_accounts_are_flagged_and_excluded_from_ranking(spark):
    rng = random.Random(4)
    fake_users = range(1_000, 1_012)
    boosted_movie = 7
    ratings = [
        (
            user,
            movie,
            2.5 + (movie == 3) + rng.choice([0, 0.5]),
            rng.randrange(900 * SECONDS_PER_DAY),
        )
        for user in range(600)
        for movie in rng.sample(range(500), 12)
    ]
    ratings += [
        (user, boosted_movie, 5.0, day * SECONDS_PER_DAY + user)
        for user in fake_users
        for day in range(0, 200, 40)
    ]
    facts_df = frames.facts(spark, ratings)
    scores_df = accounts.score_accounts(facts_df)
    assert_same_rows(
        scores_df.where("suspect").select("user_id"), [(user,) for user in fake_users]
    )

    movies_df = frames.movies(
        spark, [(3, "Good", None), (boosted_movie, "Pushed", None)]
    )
    first, second = accounts.rank_movies_excluding_suspects(
        facts_df, movies_df, scores_df, min_votes=1
    ).collect()
    assert (first.title, second.all_ratings - second.ratings) == ("Good", 60)
    assert second.all_avg_rating > first.all_avg_rating


def test_hot_movie_pairs_are_checked_only_for_users_in_lockstep_elsewhere(spark):
    hot_movie_df = spark.range(30_000).selectExpr(
        "id AS user_id", "0L AS movie_id", "id % 9 AS rating_ts"
    )
    lockstep_df = spark.range(8).selectExpr("id % 2", "1 + id div 2", "id % 2 * 900")
    facts_df = hot_movie_df.union(lockstep_df).withColumn("rating", lit(5.0))
    assert rows_of(lockstep.lockstep_raters(facts_df)) == [(0, 1, 5, 5, 5)]
