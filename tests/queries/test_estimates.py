"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

from tests.compare import rows_of
from tests.frames import parametrize_query

GENRE_CTES = """
    WITH movie_genres AS (
        SELECT DISTINCT movie_id, genre
        FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre) WHERE genre <> ''
    )
"""


@parametrize_query("approx_active_users", "medium", "odd", "empty")
def test_active_users_are_within_five_percent(result, db):
    users_by_period = defaultdict(list)
    for user, day in db.sql("SELECT user_id, rating_date FROM fact_rating").fetchall():
        users_by_period["day", day].append(user)
        users_by_period["week", day - timedelta(day.weekday())].append(user)
        users_by_period["month", day.replace(day=1)].append(user)
        users_by_period["year", day.replace(month=1, day=1)].append(user)
    exact_counts = {
        (*period, len(users)): len(set(users))
        for period, users in users_by_period.items()
    }
    assert sorted(row[:3] for row in rows_of(result)) == sorted(exact_counts)
    for row in rows_of(result):
        assert abs(row[3] - exact_counts[row[:3]]) <= max(
            0.05 * exact_counts[row[:3]], 2
        )


@parametrize_query("approx_genre_audience_overlap", "medium", "odd", "empty")
def test_genre_overlap_error_is_within_five_percent_of_union_size(result, db):
    audiences = db.sql(f"""{GENRE_CTES}
        SELECT genre, list(user_id) FROM fact_rating JOIN movie_genres USING (movie_id) GROUP BY 1
    """)
    users = {genre: set(ids) for genre, ids in audiences.fetchall()}
    assert sorted(row[:2] for row in rows_of(result)) == list(
        combinations(sorted(users), 2)
    )
    for a, b, approx_union, approx_intersection in rows_of(result):
        tolerance = 0.05 * len(users[a] | users[b]) + 2
        assert abs(approx_union - len(users[a] | users[b])) <= tolerance
        assert abs(approx_intersection - len(users[a] & users[b])) <= tolerance
        assert 0 <= approx_intersection <= approx_union


@parametrize_query("approx_vote_age_quantiles", "medium", "odd", "empty")
def test_age_quantile_rank_error_is_within_one_percent(result, db):
    by_genre = db.sql(f"""{GENRE_CTES}
        SELECT genre, list(age ORDER BY age)
        FROM (
            SELECT movie_id, rating_ts - min(rating_ts) OVER (PARTITION BY movie_id) AS age
            FROM fact_rating WHERE rating_ts > 0
        ) JOIN movie_genres USING (movie_id)
        GROUP BY 1
    """)
    ages = dict(by_genre.fetchall())
    expected = [
        (genre, pct, len(ages[genre])) for genre in ages for pct in (25, 50, 75, 90, 99)
    ]
    assert sorted(row[:3] for row in rows_of(result)) == sorted(expected)
    for genre, pct, count, age in rows_of(result):
        lower_rank = bisect_left(ages[genre], age)
        upper_rank = bisect_right(ages[genre], age)
        assert lower_rank < upper_rank
        assert 100 * lower_rank <= (pct + 1) * count
        assert 100 * upper_rank >= (pct - 1) * count
