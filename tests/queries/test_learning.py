"""Tests that ML queries return the expected rows, and beat their baselines given enough data."""

from pathlib import Path

import numpy as np
import pytest

from starhouse.abuse.queries import fake_account_scores
from starhouse.registry import load_sql_definitions
from starhouse.scratch import get_scratch_root
from tests.compare import assert_same_rows
from tests.frames import parametrize_query

ALL_DATASETS = ("medium", "odd", "empty")


@pytest.fixture
def sql(db, result):
    """Return a function that runs SQL over the tables, the query ``result`` and shared views."""
    db.register("result", result)
    db.execute("""
        CREATE MACRO cutoff() AS DATE '1999-07-01';
        CREATE VIEW votes AS SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5;
        CREATE VIEW earlier AS SELECT * FROM fact_rating WHERE rating_date < cutoff();
        CREATE VIEW voters AS SELECT DISTINCT user_id, movie_id FROM votes;
        CREATE VIEW known AS
            SELECT movie_id, count(*) AS voters FROM voters SEMI JOIN dim_movie USING (movie_id)
            GROUP BY 1 HAVING count(*) >= 10;
        CREATE VIEW pieces AS
            SELECT DISTINCT movie_id, genre
            FROM dim_movie, unnest(string_split(genres, '|')) AS t(genre) WHERE genre <> '';
        CREATE VIEW named AS SELECT * FROM pieces WHERE genre <> '(no genres listed)';
        CREATE VIEW likes AS
            SELECT DISTINCT user_id, movie_id FROM earlier WHERE rating BETWEEN 4 AND 5;
        CREATE VIEW unseen AS
            SELECT * FROM (SELECT DISTINCT user_id FROM likes)
            CROSS JOIN (SELECT movie_id, count(*) AS fans FROM likes GROUP BY 1)
            ANTI JOIN earlier USING (user_id, movie_id);
    """)
    return lambda statement: db.sql(statement).fetchall()


def assert_ranked(result, group_col, item_col, score_col):
    for _, rows in result.to_pandas().sort_values("place").groupby(group_col):
        assert list(rows.place) == list(range(1, len(rows) + 1))
        assert rows[item_col].is_unique
        assert rows[score_col].is_monotonic_decreasing
        assert np.isfinite(rows[score_col]).all()


def genre_distributions(db):
    counts = db.sql("""
        SELECT user_id, genre, count(*) AS movies
        FROM voters JOIN named USING (movie_id) SEMI JOIN result USING (user_id) GROUP BY ALL
    """).df()
    counts = counts.pivot(index="user_id", columns="genre", values="movies").fillna(0)
    return counts.div(counts.sum(axis=1), axis=0)


@parametrize_query("user_taste_segments", *ALL_DATASETS)
def test_users_with_at_least_ten_movies_get_distance_to_segment_centroid(
    result, db, sql
):
    expected = sql("""
        SELECT user_id, count(*) FROM voters SEMI JOIN named USING (movie_id)
        GROUP BY 1 HAVING count(*) >= 10
    """)
    assert_same_rows(result.select(["user_id", "movies"]), expected)
    features = genre_distributions(db)
    for _, members in result.to_pandas().groupby("segment"):
        segment_features = features.loc[members.user_id]
        assert np.allclose(
            members.distance,
            np.linalg.norm(segment_features - segment_features.mean(), axis=1),
        )


@parametrize_query("user_taste_segments", "medium")
def test_segments_are_compact_and_converged(result, db, sql):
    users = result.to_pandas().set_index("user_id").sort_index()
    features = genre_distributions(db)
    centroids = features.groupby(users.segment).mean()
    nearest = np.linalg.norm(
        features.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert sql("SELECT DISTINCT segment FROM result ORDER BY 1") == [
        (n,) for n in range(8)
    ]
    assert (nearest == users.segment).mean() > 0.98
    assert (users.distance**2).sum() < 0.55 * (
        (features - features.mean()) ** 2
    ).values.sum()


@parametrize_query("user_lapse_prediction", *ALL_DATASETS)
def test_every_recently_active_user_gets_a_churn_probability(result, sql):
    expected = sql("""
        SELECT user_id, cutoff() - max(rating_date) FILTER (rating_date < cutoff()) AS idle,
               count(*) FILTER (rating_date - cutoff() BETWEEN 0 AND 179) = 0
        FROM fact_rating GROUP BY 1 HAVING idle <= 180
    """)
    assert_same_rows(result.drop_columns("lapse_probability"), expected)
    assert all(0 <= value <= 1 for value in result["lapse_probability"].to_pylist())


@parametrize_query("missing_genre_prediction", *ALL_DATASETS)
def test_every_eligible_movie_gets_an_existing_genre(result, sql):
    expected = sql("SELECT *, movie_id IN (SELECT movie_id FROM named) FROM known")
    assert_same_rows(result.drop_columns("predicted_genre"), expected)
    assert not sql("SELECT * FROM result ANTI JOIN named ON genre = predicted_genre")


@parametrize_query("missing_genre_prediction", "medium")
def test_genre_predictions_beat_majority_class_baseline(sql):
    [(model_correct, baseline_correct)] = sql("""
        SELECT sum(right_guesses), max(movies) FROM (
            SELECT count(*) FILTER (genre = predicted_genre) AS right_guesses, count(*) AS movies
            FROM result JOIN named USING (movie_id) GROUP BY genre)
    """)
    assert model_correct > 2.5 * baseline_correct


GENRE_DAYS_SQL = """
    WITH days AS (
        SELECT genre, rating_date, count(*) AS count FROM votes JOIN pieces USING (movie_id)
        GROUP BY ALL
    ), horizon AS (
        SELECT last - 27 AS start, last - 27 + range::INT AS rating_date
        FROM (SELECT max(rating_date) AS last FROM fact_rating), range(28)
    )
"""


@parametrize_query("genre_volume_forecast", *ALL_DATASETS)
def test_every_genre_with_history_gets_a_four_week_forecast(result, sql):
    expected = sql(f"""{GENRE_DAYS_SQL}
        SELECT genre, rating_date, coalesce(count, 0)
        FROM (
            SELECT DISTINCT genre, h.rating_date FROM days d, horizon h WHERE d.rating_date < start
        )
        LEFT JOIN days USING (genre, rating_date)
    """)
    assert_same_rows(result.drop_columns("forecast"), expected)
    assert all(0 <= value < np.inf for value in result["forecast"].to_pylist())


@parametrize_query("fake_account_scores", *ALL_DATASETS)
def test_every_rater_is_scored_and_at_most_ten_percent_are_flagged(result, sql):
    expected = sql("SELECT user_id, count(*) FROM votes GROUP BY 1")
    assert_same_rows(result.select(["user_id", "votes"]), expected)
    assert all(0 <= value < np.inf for value in result["score"].to_pylist())
    assert sum(result["suspect"].to_pylist()) <= 0.1 * result.num_rows


@parametrize_query("fake_account_scores", "medium")
def test_lockstep_accounts_score_higher_than_other_accounts(sql):
    [(auc,)] = sql(f"""
        WITH pairs AS ({load_sql_definitions()["lockstep_raters"]}),
        marked AS (
            SELECT score, user_id IN (SELECT unnest([user_id_a, user_id_b]) FROM pairs) AS in_step
            FROM result
        )
        SELECT avg((a.score > b.score)::INT) FROM marked a, marked b WHERE a.in_step > b.in_step
    """)
    assert auc > 0.95
