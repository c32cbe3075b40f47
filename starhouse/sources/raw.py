"""The raw zone: a typed, unvalidated snapshot of one delivery's two CSV files."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhouse.concurrency import run_concurrently
from starhouse.errors import MissingColumnsError
from starhouse.functions.numbers import parse_decimal, parse_long
from starhouse.schemas import DIM_MOVIE_SCHEMA, MOVIES_HEADER, RATINGS_HEADER
from starhouse.sources import files
from starhouse.sources.csv_files import CsvInput
from starhouse.sources.parquet import counted, read_parquet

logger = logging.getLogger(__name__)

_PROVENANCE_SCHEMA = (
    "extra map<string,string>, row_id struct<file:string,block:bigint,record:bigint>"
)
RAW_RATINGS_SCHEMA = f"user_id bigint, movie_id bigint, rating double, rating_ts bigint, {_PROVENANCE_SCHEMA}"
RAW_MOVIES_SCHEMA = f"{DIM_MOVIE_SCHEMA}, {_PROVENANCE_SCHEMA}"

_HEADERS_FILE = "_headers.json"


@dataclass(frozen=True)
class IngestResult:
    """The number of rows ingested from each file."""

    ratings: int
    movies: int


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` lacks any required column (case-sensitive)."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)


def read_ratings(source: CsvInput, na_values: Sequence[str] = ()) -> DataFrame:
    """Read ratings files into typed columns. Non-numeric values become null."""
    return source.read(list(RATINGS_HEADER), na_values).select(
        parse_long(col("userId")).alias("user_id"),
        parse_long(col("movieId")).alias("movie_id"),
        parse_decimal(col("rating")).alias("rating"),
        parse_long(col("timestamp")).alias("rating_ts"),
        "extra",
        "row_id",
    )


def read_movies(source: CsvInput, na_values: Sequence[str] = ()) -> DataFrame:
    """Read movies files, parsing the movie ID and leaving the text columns unchanged."""
    return source.read(list(MOVIES_HEADER), na_values).select(
        parse_long(col("movieId")).alias("movie_id"),
        "title",
        "genres",
        "extra",
        "row_id",
    )


@dataclass(frozen=True)
class LandedDelivery:
    """A view of one delivery in multi-batch tables, readable downstream like a ``RawZone``."""

    all_ratings: DataFrame
    all_movies: DataFrame
    batch_no: int

    def ratings(self) -> DataFrame:
        """Return the ratings for this delivery."""
        return self.all_ratings.filter(col("batch_no") == self.batch_no)

    def movies(self) -> DataFrame:
        """Return the movies for this delivery."""
        return self.all_movies.filter(col("batch_no") == self.batch_no)

    def require_columns(self) -> None:
        """Raise ``MissingColumnsError`` if either table lacks a required column."""
        require_columns(self.all_ratings, list(RATINGS_HEADER.values()), "ratings_raw")
        require_columns(self.all_movies, list(MOVIES_HEADER.values()), "movies_raw")


class RawZone:
    """The ``ratings_raw`` and ``movies_raw`` tables under one root directory.

    Both have a fixed schema. The source headers are stored in a sidecar file so that downstream
    stages can distinguish a missing column from an empty one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._ratings_path = f"{root}/ratings_raw"
        self._movies_path = f"{root}/movies_raw"

    def ingest(
        self, ratings_csv: str, movies_csv: str, na_values: Sequence[str] = ()
    ) -> IngestResult:
        """Overwrite both tables from the given files. Nothing is written unless both files exist.

        Fields that exactly match one of ``na_values`` become null, including in text columns.
        """
        files.require_paths(self._spark, ratings_csv, movies_csv)
        counts = run_concurrently(
            self._spark,
            lambda: self._replace(
                self._ratings_path, ratings_csv, read_ratings, na_values
            ),
            lambda: self._replace(
                self._movies_path, movies_csv, read_movies, na_values
            ),
        )
        logger.info("landed %d ratings and %d movies", *counts)
        return IngestResult(*counts)

    def ratings(self) -> DataFrame:
        """Read the ingested ratings. Sort by ``row_id`` to restore file order."""
        return read_parquet(self._spark, RAW_RATINGS_SCHEMA, self._ratings_path)

    def movies(self) -> DataFrame:
        """Read the ingested movies. Sort by ``row_id`` to restore file order."""
        return read_parquet(self._spark, RAW_MOVIES_SCHEMA, self._movies_path)

    def require_columns(self) -> None:
        """Raise ``MissingColumnsError`` if any file lacked a required column (case-sensitive)."""
        for source, path, required in (
            ("the ratings file", self._ratings_path, RATINGS_HEADER),
            ("the movies file", self._movies_path, MOVIES_HEADER),
        ):
            files.require_paths(self._spark, f"{path}/{_HEADERS_FILE}")
            headers = json.loads(
                files.read_first_line(self._spark, f"{path}/{_HEADERS_FILE}")
            ) or [[]]
            missing = [
                name
                for name in required
                if any(name not in header for header in headers)
            ]
            if missing:
                raise MissingColumnsError(source, missing)

    def _replace(
        self, path: str, csv_path: str, read_fn: Callable, na_values: Sequence[str]
    ) -> int:
        source = CsvInput.at(self._spark, csv_path)
        observed_df, observation = counted(read_fn(source, na_values))
        files.export_writer(observed_df, path, [_HEADERS_FILE]).parquet(path)
        files.write_line(
            self._spark, f"{path}/{_HEADERS_FILE}", json.dumps(source.headers)
        )
        return observation.get["rows"]
