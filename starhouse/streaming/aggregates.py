"""Streaming aggregations over ratings that may be late or duplicated.

Ratings are deduplicated in the state store, then merged into a table of running sums and counts.
The cost of a micro-batch depends on its own size and that table's, not on the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
)

from starhouse.functions.dates import epoch_to_date
from starhouse.functions.genres import distinct_genres
from starhouse.functions.ratings import (
    MIN_VOTES,
    is_vote,
    mean_from_totals,
    merged_vote_totals,
    rating_totals,
    vote_totals,
)
from starhouse.reports.rankings import top_rated, movie_stats
from starhouse.schemas import DAILY_METRICS_SCHEMA, DIM_MOVIE_SCHEMA, FACT_KEY
from starhouse.streaming.job import StreamJob, deduplicate_stream
from starhouse.streaming.sinks import StateTable
from starhouse.warehouse.load import to_facts


def _merge_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals`` by key, keeping only the columns of ``increments``."""
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    return (
        totals.select(*increments.columns).union(increments).groupBy(*keys).agg(*sums)
    )


class DailyMetrics(StreamJob):
    """Maintains the daily rating count, exact active user count and average rating."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"{DAILY_METRICS_SCHEMA}, rated bigint, rating_sum double"
        self._days = StateTable(spark, f"{root}/daily_metrics", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Emit an extra activity row per rating, with a null movie and timestamp. Deduplication
        # leaves one per user and day, so their counts are additive, unlike distinct counts.
        events = to_facts(stream, "row_id").selectExpr(
            "row_id",
            "user_id",
            "rating_date",
            "inline(array(struct(movie_id, rating_ts, rating), NULL))",
        )
        return deduplicate_stream(events, [*FACT_KEY, "rating_date"], "rating")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("rating_date").agg(
            count("movie_id").alias("ratings_cnt"),
            count_if(isnull("movie_id")).alias("users_active"),
            count("rating").alias("rated"),
            F.sum("rating").alias("rating_sum"),
        )
        daily_totals = _merge_totals(
            self._days.before(batch_id), increments, ["rating_date"]
        )
        avg_rating = mean_from_totals("rating_sum", "rated", 3)
        self._days.commit(batch_id, daily_totals.withColumn("avg_rating", avg_rating))

    def metrics(self) -> DataFrame:
        """Return the daily metrics for all ratings processed so far."""
        return self._days.read().drop("rated", "rating_sum")


class TopMovies(StreamJob):
    """Updates the top-rated ranking of a static movie catalog after every micro-batch."""

    def __init__(
        self, movies: DataFrame, root: str, limit: int = 10, min_votes: int = MIN_VOTES
    ) -> None:
        super().__init__(movies.sparkSession, root)
        self._movies = movies
        self._limit = limit
        self._min_votes = min_votes
        totals_schema = (
            "movie_id bigint, ratings bigint, rated bigint, rating_sum double"
        )
        ranking_schema = (
            f"place int, {DIM_MOVIE_SCHEMA}, ratings bigint, avg_rating double"
        )
        self._totals = StateTable(self.spark, f"{root}/movie_totals", totals_schema)
        self._ranking = StateTable(self.spark, f"{root}/top_movies", ranking_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(to_facts(stream, "row_id"), FACT_KEY, "rating")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("movie_id").agg(*rating_totals())
        totals = _merge_totals(self._totals.before(batch_id), increments, ["movie_id"])
        self._totals.commit(batch_id, totals)
        stats = movie_stats(self._totals.read(), self._movies)
        ranking = top_rated(stats, "movie_id", "ratings", self._limit, self._min_votes)
        self._ranking.commit(batch_id, ranking)

    def ranking(self) -> DataFrame:
        """Return the latest committed ranking."""
        return self._ranking.read()


class GenreWindows(StreamJob):
    """Maintains vote counts and averages per genre in event-time windows sliding by one UTC day."""

    def __init__(self, movies: DataFrame, root: str, window_days: int = 7) -> None:
        super().__init__(movies.sparkSession, root)
        self._catalog = movies.select("movie_id", distinct_genres().alias("genres"))
        self._days = window_days
        schema = "window_start date, genre string, votes bigint, avg_rating double, vote_sum double"
        self._windows = StateTable(self.spark, f"{root}/genre_windows", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.filter(is_vote()).dropna(subset=FACT_KEY), FACT_KEY, "rating"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.groupBy("movie_id", epoch_to_date().alias("day"))
            .agg(*vote_totals())
            # Use a left join so the stateful side still executes when the catalog is empty.
            .join(self._catalog, "movie_id", "left")
            .withColumn("genre", explode(coalesce("genres", array())))
            .groupBy("genre", "day")
            .agg(*merged_vote_totals())
            .withColumn("age", explode(lit(list(range(self._days)))))
            .select(
                date_sub("day", "age").alias("window_start"),
                "genre",
                "votes",
                "vote_sum",
            )
        )
        windows = _merge_totals(
            self._windows.before(batch_id), increments, ["window_start", "genre"]
        )
        self._windows.commit(
            batch_id, windows.withColumn("avg_rating", expr("vote_sum / votes"))
        )

    def windows(self) -> DataFrame:
        """Return metrics for every window and genre with votes, including open windows."""
        return self._windows.read().drop("vote_sum")
