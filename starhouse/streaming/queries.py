"""Entry points that run the streaming jobs against a data directory.

Each replays the input in chunks under the scratch root. The job stops after every chunk and
resumes from its checkpoint, and the result is read from its output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.dates import SECONDS_PER_DAY
from starhouse.schemas import FACT_KEY
from starhouse.scratch import new_scratch_path
from starhouse.sources.archive import restore_csv
from starhouse.sources.tables import Tables
from starhouse.streaming import aggregates, alerts, loads, orphans, sessions
from starhouse.streaming.replay import instalments, publish, replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ratings files as they arrive and count accepted and quarantined records."""
    records = Tables(spark, data_dir).rating_records
    job = loads.CsvIngest(spark, new_scratch_path(spark, "csv-ingest"))
    input_dir = f"{job.root}/inbox"
    for chunk_filter in instalments(records, "batch_no"):
        restore_csv(records.filter(chunk_filter), input_dir)
        job.drain(loads.stream_file_paths(spark, input_dir))
    return job.counts()


def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of movie records into the catalog."""
    tables = Tables(spark, data_dir)
    job = loads.MovieUpsert(tables.movies, new_scratch_path(spark, "movie-upsert"))
    replay(tables.raw_movies, job)
    return job.movies.read()


def stream_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of the top-rated movies from the ratings stream."""
    tables = Tables(spark, data_dir)
    job = aggregates.TopMovies(tables.movies, new_scratch_path(spark, "top-movies"))
    replay(tables.raw_ratings, job)
    return job.ranking()


def stream_genre_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vote counts and averages per genre over a sliding 7-day event-time window."""
    tables = Tables(spark, data_dir)
    job = aggregates.GenreWindows(
        tables.movies, new_scratch_path(spark, "genre-windows")
    )
    replay(tables.raw_ratings, job)
    return job.windows()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ratings by user, extending and merging sessions as late ratings arrive."""
    # A replay chunk spans months, so use wider buckets than for a live stream.
    root = new_scratch_path(spark, "sessions")
    job = sessions.UserSessions(spark, root, bucket_seconds=60 * SECONDS_PER_DAY)
    replay(Tables(spark, data_dir).raw_ratings, job)
    return job.sessions()


def stream_vote_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per movie on its tenth vote, which makes it eligible for the rankings."""
    tables = Tables(spark, data_dir)
    job = alerts.ThresholdAlerts(tables.facts, new_scratch_path(spark, "alerts"))
    replay(tables.raw_ratings, job)
    return job.alerts()


def stream_orphan_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer orphan ratings and release them when their movie record arrives."""
    tables = Tables(spark, data_dir)
    job = orphans.OrphanResolution(tables.movies, new_scratch_path(spark, "orphans"))
    for chunk_filter in instalments(tables.raw_ratings, "batch_no"):
        movies = publish(
            tables.raw_movies.filter(chunk_filter), f"{job.root}/movie_inbox"
        )
        ratings = publish(
            tables.raw_ratings.filter(chunk_filter), f"{job.root}/rating_inbox"
        )
        job.drain(orphans.union_streams(ratings, movies))
    return job.held()
