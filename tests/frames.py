"""Helpers for building small DataFrames and parametrizing query tests."""

from __future__ import annotations

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas
from starhouse.sources.parquet import create_small_df
from tests.odd_tables import utc_day

DATASETS = ("small", "odd", "empty")


def parametrize_query(query: str, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test with a query's ``result`` on each dataset (default: ``DATASETS``)."""
    return pytest.mark.parametrize(
        "query, dataset", [(query, d) for d in datasets or DATASETS]
    )


def spy(monkeypatch: pytest.MonkeyPatch, target: object, name: str) -> list:
    """Patch a function or method and return a list that records its subsequent return values."""
    results, original = [], getattr(target, name)

    def wrapper(*args: object, **kwargs: object) -> object:
        results.append(original(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(target, name, wrapper)
    return results


def facts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create facts from (user_id, movie_id, rating, rating_ts) tuples."""
    return create_small_df(
        spark, schemas.FACT_RATING_SCHEMA, [(*row, utc_day(row[3])) for row in rows]
    )


def movies(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a movie dimension from (movie_id, title, genres) tuples."""
    return create_small_df(spark, schemas.DIM_MOVIE_SCHEMA, rows)


def raw_ratings(
    spark: SparkSession, rows: Iterable[tuple], batch_no: int = 1
) -> DataFrame:
    """Create a raw delivery from (user_id, movie_id, rating, rating_ts) tuples in arrival order."""
    schema = "user_id bigint, movie_id bigint, rating double, rating_ts bigint"
    return _create_raw_df(spark, schema, rows, batch_no)


def raw_movies(
    spark: SparkSession, rows: Iterable[tuple], batch_no: int = 1
) -> DataFrame:
    """Create a raw delivery from (movie_id, title, genres) tuples in arrival order."""
    return _create_raw_df(spark, schemas.DIM_MOVIE_SCHEMA, rows, batch_no)


def _create_raw_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple], batch_no: int
) -> DataFrame:
    numbered_rows = [
        (row_id, batch_no, *row) for row_id, row in enumerate(rows, 1_000 * batch_no)
    ]
    return create_small_df(
        spark, f"row_id bigint, batch_no int, {schema}", numbered_rows
    )
