"""Access to a data directory's warehouse tables and pending input, stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starhouse import schemas


@dataclass
class Tables:
    """Lazily read tables in a data directory. Warehouse schemas are fixed; others are inferred."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def facts(self) -> DataFrame:
        """The rating fact table, with one row per user, movie and timestamp (in seconds)."""
        return self._read("fact_rating", schemas.FACT_RATING_SCHEMA)

    @cached_property
    def movies(self) -> DataFrame:
        """The movie dimension table."""
        return self._read("dim_movie", schemas.DIM_MOVIE_SCHEMA)

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension table, containing the user IDs."""
        return self._read("dim_user", schemas.DIM_USER_SCHEMA)

    @cached_property
    def raw_ratings(self) -> DataFrame:
        """Raw, unvalidated ratings with their delivery (``batch_no``) and order (``row_id``)."""
        return self._read("ratings_raw")

    @cached_property
    def raw_movies(self) -> DataFrame:
        """Raw, unvalidated movie records with ``batch_no`` and ``row_id``."""
        return self._read("movies_raw")

    @cached_property
    def rating_records(self) -> DataFrame:
        """The archive of delivered ratings files, one CSV record per row."""
        return self._read("ratings_csv")

    @cached_property
    def movie_records(self) -> DataFrame:
        """The archive of delivered movies files, one CSV record per row."""
        return self._read("movies_csv")

    @cached_property
    def legacy_ratings(self) -> DataFrame:
        """The archived lines of the legacy ratings file."""
        return self._read("legacy_ratings")

    @cached_property
    def legacy_items(self) -> DataFrame:
        """The archived lines of the legacy movie file."""
        return self._read("legacy_items")

    @cached_property
    def legacy_genres(self) -> DataFrame:
        """The archived lines of the legacy genre vocabulary."""
        return self._read("legacy_genres")
