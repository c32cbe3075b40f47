"""Tests that fact aggregations scale their task count with row count without changing results."""

import re

import pytest

from starhouse.abuse import lockstep
from starhouse.functions.genres import named_genres
from starhouse.learning import genres, segments
from starhouse.operators import sequences, skew
from starhouse.reports import genres as genre_reports
from starhouse.reports import users
from tests import frames
from tests.compare import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture
def facts(spark):
    """Return 600 skewed ratings: a fifth come from one user and a seventh are for one movie."""
    ratings = [
        (
            n % 43 if n % 5 else -1,
            n % 31 if n % 7 else 0,
            4.0 + n % 3 // 2,
            n // 200 * 10**7 + n,
        )
        for n in range(600)
    ]
    return frames.facts(spark, ratings)


@pytest.fixture
def catalog(spark):
    return frames.movies(
        spark, [(m, None, f"Kind {m % 3}|Mood {m % 4}") for m in range(30)]
    )


@pytest.fixture
def assert_tasks(monkeypatch):
    """Provide a helper that checks a job's partition counts and results at 50 rows per task."""

    def check(expected_tasks, module, job):
        expected = rows_of(job())
        grouped_dfs = frames.spy(monkeypatch, module, "treat_hot_keys_apart")
        monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
        assert_same_rows(job(), expected)
        assert expected and grouped_dfs
        assert all(
            f", {expected_tasks}), REPARTITION_BY_NUM" in get_physical_plan(df)
            for df in grouped_dfs
        )

    return check


def test_sessions(assert_tasks, facts):
    assert_tasks(12, sequences, lambda: users.sessions(facts))


def test_sessions_with_hot_keys(facts, monkeypatch):
    expected = rows_of(users.sessions(facts, gap_seconds=2))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    sessions_df = users.sessions(facts, gap_seconds=2)
    # Users with more than ten fact rows are now hot keys, accounting for 590 rows in total.
    assert re.search(
        r"session_no\S+ 30\), REPARTITION_BY_NUM", get_physical_plan(sessions_df)
    )
    assert_same_rows(sessions_df, expected)


def test_genre_affinity(assert_tasks, facts, catalog):
    assert_tasks(12, users, lambda: users.genre_affinity(facts, catalog))


def test_genre_predictions(assert_tasks, facts, catalog):
    deduplicated_df = facts.dropDuplicates(["user_id", "movie_id"])
    expected_tasks = -(-deduplicated_df.count() // 50)
    assert_tasks(
        expected_tasks, genres, lambda: genres.predict_genres(deduplicated_df, catalog)
    )


def test_period_cube(assert_tasks, facts, catalog):
    assert_tasks(12, genre_reports, lambda: genre_reports.period_cube(facts, catalog))


def test_genre_shares(assert_tasks, spark, facts, catalog):
    genre_index_df = spark.range(3).selectExpr(
        "concat('Kind ', id) AS genre", "int(id) AS index"
    )

    def compute_shares():
        shares_df = segments._compute_genre_shares(
            facts, catalog.withColumn("genres", named_genres()), genre_index_df, 3
        )
        return shares_df.selectExpr("user_id", "movies", "to_json(mix)")

    assert_tasks(12, segments, compute_shares)


def test_lockstep_raters(assert_tasks, facts):
    assert_tasks(24, lockstep, lambda: lockstep._get_shared_cell_spans(facts, 900))


def test_skips_shuffle_when_input_fits_one_task(facts):
    assert "Exchange" not in get_physical_plan(
        skew.treat_hot_keys_apart(facts, ["user_id"], lambda df: df)
    )
