"""Fixtures for Spark sessions, test datasets and registered query results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starhouse.registry import discover_queries
from starhouse.session import build_session
from tests.compare import connect
from tests.odd_tables import make_edge_case_tables, write_tables

PARALLEL_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that rejects implicit cross joins, in a time zone far from UTC."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each dataset name to its data directory."""
    return {
        "small": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"),
        "medium": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def running_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    shuffling_spark: SparkSession,
    folders: dict[str, str],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit each query needed by the selected tests once, and yield the futures.

    Queries run concurrently because small jobs spend most of their time waiting. The edge-case
    dataset ("odd") runs without automatic broadcasts to exercise the salted joins.
    """

    def run_query(query: str, dataset: str) -> pa.Table:
        session = shuffling_spark if dataset == "odd" else spark
        return discover_queries()[query](session, folders[dataset]).toArrow()

    required_queries = dict.fromkeys(
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(PARALLEL_QUERIES)
    yield {key: pool.submit(run_query, *key) for key in required_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    running_queries: dict[tuple[str, str], Future], query: str, dataset: str
) -> pa.Table:
    """Return the result of the test's query on its dataset."""
    return running_queries[query, dataset].result()


@pytest.fixture
def db(folders: dict[str, str], dataset: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with views over the test's dataset."""
    with connect(folders[dataset]) as connection:
        yield connection
