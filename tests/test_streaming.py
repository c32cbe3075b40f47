"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crashes."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starhouse.registry import discover_queries, load_sql_definitions
from starhouse.sources import versioned
from starhouse.streaming import aggregates, loads, orphans, queries, replay, sessions
from starhouse.streaming.job import StreamJob
from starhouse.streaming.sinks import LogTable
from tests import frames
from tests.compare import assert_same_rows, assert_same_table, connect
from tests.odd_tables import SECONDS_PER_DAY

STREAMING_QUERIES = [name for name in discover_queries() if name.startswith("stream_")]


def drain_after_a_crash(job, stream, drain=StreamJob.drain):
    """Inject a failure between a micro-batch's writes and its commit, then restart the stream."""

    def apply_and_crash(batch_df, batch_id):
        type(job).apply(job, batch_df, batch_id)
        raise OSError("cluster lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "apply", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="cluster lost"):
            drain(job, stream)
    drain(job, stream)


@pytest.fixture(scope="module")
def crashed_results(spark, folders):
    """Run every streaming query on the edge-case tables in three batches, each processed twice."""
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMING_QUERIES)
    ) as pool:
        patch.setattr(StreamJob, "drain", drain_after_a_crash)
        patch.setattr(queries, "replay", partial(replay.replay, count=3))
        patch.setattr(queries, "instalments", partial(replay.instalments, count=3))
        return {
            name: pool.submit(discover_queries()[name], spark, folders["odd"])
            for name in STREAMING_QUERIES
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_micro_batch_retries_do_not_lose_or_duplicate_rows(
    name, crashed_results, folders
):
    with connect(folders["odd"]) as db:
        expected = db.sql(load_sql_definitions()[name]).to_arrow_table()
    assert_same_table(crashed_results[name].result().toArrow(), expected)


def test_late_rating_merges_two_sessions_after_restart(spark, tmp_path):
    def run_session_job(*timestamps):
        job = sessions.UserSessions(spark, f"{tmp_path}/job")
        ratings_df = frames.raw_ratings(
            spark, [(1, 1, None, timestamp) for timestamp in timestamps]
        )
        job.drain(replay.publish(ratings_df, f"{tmp_path}/inbox"))
        return job.sessions()

    assert_same_rows(run_session_job(0, 3_600), [(1, 0, 0, 1), (1, 3_600, 3_600, 1)])
    assert_same_rows(run_session_job(1_800, 0), [(1, 0, 3_600, 3)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_stream_deduplicates_keys_and_prunes_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)

    def publish_ratings(user_id):
        ratings_df = frames.raw_ratings(
            spark, [(0, 1, float(user_id), 0), (user_id, 1, 2.0, 0)], user_id
        )
        return replay.publish(ratings_df, f"{tmp_path}/inbox")

    job = aggregates.DailyMetrics(spark, f"{tmp_path}/job")
    query = job.start(publish_ratings(1), processingTime="0 seconds")
    try:
        query.processAllAvailable()
        for user_id in (2, 3, 4):
            publish_ratings(user_id)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.metrics().drop("rating_date"), [(5, 5, 1.8)])
    assert len(list((tmp_path / "job" / "daily_metrics").iterdir())) == 2


def test_movie_upsert_ignores_redelivered_stale_row(spark, tmp_path):
    for batch_no, title in ((2, "Newer"), (1, "Older")):
        job = loads.MovieUpsert(
            frames.movies(spark, [(1, "Stored", None)]), f"{tmp_path}/job"
        )
        updates_df = frames.raw_movies(spark, [(1, title, None)], batch_no)
        job.drain(replay.publish(updates_df, f"{tmp_path}/inbox"))
    assert_same_rows(job.movies.read(), [(1, "Newer", None, 2_000)])


def test_readers_ignore_partially_written_micro_batch(spark, tmp_path):
    log_table = LogTable(spark, str(tmp_path), "id bigint")
    log_table.append(0, spark.range(1))
    log_table.append(1, spark.range(5, 7))
    (tmp_path / "micro_batch=1" / "_SUCCESS").unlink()
    assert_same_rows(log_table.read(), [(0,)])


def test_session_batches_read_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    job = sessions.UserSessions(spark, str(tmp_path))
    state_reads = frames.spy(monkeypatch, job._pieces, "before")
    for day in range(10):
        midnight_ratings = [
            (user_id, 1, None, day * SECONDS_PER_DAY + offset)
            for user_id in range(5)
            for offset in (-9, 9)
        ]
        job.apply(frames.facts(spark, midnight_ratings), day)
        assert state_reads[-1].count() == (5 if day else 0)
    expected = [
        (user_id, day * SECONDS_PER_DAY - 9, day * SECONDS_PER_DAY + 9, 2)
        for user_id in range(5)
        for day in range(10)
    ]
    assert_same_rows(job.sessions(), expected)
    assert len(list(tmp_path.glob("sessions/*/bucket=*"))) == 12


def test_orphan_ratings_are_reread_only_when_their_movie_arrives(
    spark, tmp_path, monkeypatch
):
    job = orphans.OrphanResolution(frames.movies(spark, []), str(tmp_path))
    state_reads = frames.spy(monkeypatch, job._held, "before")
    for batch_id in range(10):
        ratings_df = frames.raw_ratings(
            spark, [(1, movie_id, None, 0) for movie_id in (-9, batch_id)], batch_id
        )
        movies_df = frames.raw_movies(spark, [(batch_id - 1, "Late", None)], batch_id)
        job.apply(orphans.union_streams(ratings_df, movies_df), batch_id)
    assert [df.count() for df in state_reads] == [0] + [2] * 9
    assert_same_rows(
        job.held().groupBy("status").count(), [("released", 9), ("waiting", 11)]
    )
