"""Late-arriving dimension handling: buffer orphan ratings until their movie record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from starhouse.concurrency import run_concurrently
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.reshape import union_with_label, union_all
from starhouse.operators.skew import lookup_join
from starhouse.streaming.job import StreamJob
from starhouse.streaming.sinks import LogTable, StateTable

_ROW_SCHEMA = "row_id bigint, batch_no int, movie_id bigint"
# Maximum number of new movie IDs in the filter pushed down for Parquet page skipping.
_MAX_FILTER_IDS = 10_000


def union_streams(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Union the rating and movie streams so they advance together under one checkpoint."""
    columns = ["row_id", "batch_no", "movie_id"]
    combined = union_with_label(
        "kind", rating=ratings.select(*columns), movie=movies.select(*columns, "title")
    )
    return combined.dropna(subset="movie_id")


class OrphanResolution(StreamJob):
    """Buffers orphan ratings from ``union_streams`` until their movie arrives, with no timeout.

    A delivery's movies must be published together, and no later than its ratings. A stream-stream
    join would keep every rating in state indefinitely. Instead, orphans are written once, sorted by
    movie, and read back when their movie arrives; only the movie-level tables are rewritten.
    """

    def __init__(self, existing_movies: DataFrame, root: str) -> None:
        super().__init__(existing_movies.sparkSession, root)
        self._stored = existing_movies.select("movie_id")
        released_schema = f"{_ROW_SCHEMA}, released_batch int, title string"
        self._listings = StateTable(
            self.spark, f"{root}/listings", f"{_ROW_SCHEMA}, title string"
        )
        self._awaited = StateTable(
            self.spark, f"{root}/awaited", "movie_id bigint, since bigint"
        )
        self._held = LogTable(self.spark, f"{root}/held", _ROW_SCHEMA)
        self._released = LogTable(self.spark, f"{root}/released", released_schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched = lookup_join(batch_df, self._stored, ["movie_id"], "left_anti")
        movie_rows = union_all(
            [self._listings.before(batch_id), unmatched.filter("kind = 'movie'")]
        )
        first_seen = top_k_per_group(
            movie_rows, ["movie_id"], ["batch_no", desc("row_id")], 1
        )
        self._listings.commit(batch_id, first_seen)

        movies = self._listings.read().selectExpr(
            "movie_id", "batch_no released_batch", "title"
        )
        ratings = unmatched.filter("kind = 'rating'").drop("kind", "title")
        ratings = lookup_join(ratings, movies, ["movie_id"], "left")
        orphans = ratings.filter("released_batch IS NULL").withColumn(
            "since", lit(batch_id)
        )

        pending_movies = self._awaited.before(batch_id)
        resolved = self._held_for(pending_movies.join(movies, "movie_id"), batch_id)
        released = union_all([ratings, resolved]).filter("released_batch > batch_no")
        still_pending = (
            union_all([pending_movies.join(movies, "movie_id", "left_anti"), orphans])
            .groupBy("movie_id")
            .agg(F.min("since").alias("since"))
        )
        run_concurrently(
            self.spark,
            lambda: self._released.append(batch_id, released),
            lambda: self._held.append(
                batch_id, orphans.sortWithinPartitions("movie_id")
            ),
            lambda: self._awaited.commit(batch_id, still_pending),
        )

    def held(self) -> DataFrame:
        """Return every orphan rating seen so far, with status ``released`` or ``waiting``."""
        waiting = lookup_join(
            self._held.read(), self._awaited.read(), ["movie_id"], "left_semi"
        )
        return union_with_label(
            "status", released=self._released.read(), waiting=waiting
        ).select("row_id", "batch_no", "movie_id", "status", "released_batch", "title")

    def _held_for(self, movies: DataFrame, batch_id: int) -> DataFrame:
        """Return the ratings buffered by earlier micro-batches, joined to ``movies``."""
        oldest = (
            movies.select("movie_id", "since")
            .orderBy("since")
            .take(_MAX_FILTER_IDS + 1)
        )
        buffered = self._held.before(
            batch_id, since=oldest[0].since if oldest else batch_id
        )
        if 0 < len(oldest) <= _MAX_FILTER_IDS:
            buffered = buffered.filter(
                f"movie_id IN ({', '.join(f'{row.movie_id}L' for row in oldest)})"
            )
        return lookup_join(buffered, movies, ["movie_id"])
