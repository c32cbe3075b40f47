"""File conversion entry points for a data directory. Each uses a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.scratch import new_scratch_path
from starhouse.sources import legacy, raw
from starhouse.sources.archive import restore_lines
from starhouse.sources.csv_files import CsvInput
from starhouse.sources.tables import Tables


def legacy_convert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy ratings file to the canonical CSV, and read it back."""
    work_dir = new_scratch_path(spark, "legacy-ratings")
    source_path = restore_lines(
        Tables(spark, data_dir).legacy_ratings, f"{work_dir}/source"
    )
    legacy.convert_ratings(
        spark, source_path, f"{work_dir}/ratings.csv", f"{work_dir}/rejected"
    )
    return raw.read_ratings(CsvInput.at(spark, f"{work_dir}/ratings.csv")).drop(
        "extra", "row_id"
    )


def legacy_convert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the legacy movie file and its genre flags to the canonical CSV, and read it back."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "legacy-movies")
    source_path = restore_lines(tables.legacy_items, f"{work_dir}/source")
    vocabulary_path = restore_lines(tables.legacy_genres, f"{work_dir}/vocabulary")
    legacy.convert_movies(
        spark,
        source_path,
        vocabulary_path,
        f"{work_dir}/movies.csv",
        f"{work_dir}/rejected",
    )
    return raw.read_movies(CsvInput.at(spark, f"{work_dir}/movies.csv")).drop(
        "extra", "row_id"
    )
