"""The four dashboard datasets, built with a shared date filter and vote threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from starhouse.functions.ratings import MIN_VOTES
from starhouse.operators.reshape import union_with_label
from starhouse.reports import daily, rankings
from starhouse.scratch import materialize
from starhouse.warehouse.store import Warehouse

TITLE_LIMIT = 15
GENRE_LIMIT = 10


@dataclass(frozen=True)
class Dashboard:
    """Dashboard datasets: daily trend, latest daily metrics, and title and genre rankings."""

    trend: DataFrame
    latest: DataFrame
    titles: DataFrame
    genres: DataFrame

    def as_table(self) -> DataFrame:
        """Union the four datasets, with a ``section`` column identifying each row's source."""
        return union_with_label(
            "section",
            trend=_build_daily_section(self.trend),
            latest=_build_daily_section(self.latest),
            titles=self.titles.withColumnRenamed("title", "label"),
            genres=self.genres.withColumnsRenamed(
                {"genre": "label", "total_ratings": "ratings"}
            ),
        )


def build_dashboard(
    facts: DataFrame,
    movies: DataFrame,
    metrics: DataFrame,
    since: rankings.StartDate = None,
    min_votes: int = MIN_VOTES,
    title_limit: int = TITLE_LIMIT,
    genre_limit: int = GENRE_LIMIT,
) -> Dashboard:
    """Build the dashboard from the facts, the movie catalog and the daily ``metrics``.

    The facts are aggregated once and reused for both rankings. Datasets are empty if no rows
    match the filters.
    """
    trend = daily.daily_series(metrics, since)
    totals = materialize(rankings.movie_totals(facts, since), "movie-totals")
    titles = rankings.title_stats(totals, movies)
    genres = rankings.genre_stats(totals, movies)
    return Dashboard(
        trend=trend,
        latest=daily.latest_days(trend),
        titles=rankings.top_rated(titles, "title", "ratings", title_limit, min_votes),
        genres=rankings.top_rated(
            genres, "genre", "total_ratings", genre_limit, min_votes
        ),
    )


def load_dashboard(
    warehouse: Warehouse,
    since: rankings.StartDate = None,
    min_votes: int = MIN_VOTES,
    title_limit: int = TITLE_LIMIT,
    genre_limit: int = GENRE_LIMIT,
) -> Dashboard:
    """Build the dashboard from warehouse tables. The daily metrics table must already exist."""
    tables = (
        warehouse.facts.read(since),
        warehouse.movies.read(),
        warehouse.daily_metrics.read(),
    )
    return build_dashboard(*tables, since, min_votes, title_limit, genre_limit)


def _build_daily_section(metrics: DataFrame) -> DataFrame:
    # The unpartitioned window is safe because there is only one row per day.
    return metrics.select(
        row_number().over(Window.orderBy("rating_date")).alias("place"),
        col("rating_date").cast("string").alias("label"),
        col("ratings_cnt").alias("ratings"),
        "users_active",
        "avg_rating",
    )
