"""Migration of a legacy archive into the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starhouse.concurrency import run_concurrently
from starhouse.sources import legacy
from starhouse.sources.files import require_paths
from starhouse.sources.raw import RawZone
from starhouse.warehouse.load import LoadResult, load_rows
from starhouse.warehouse.metrics import materialize_daily_metrics
from starhouse.warehouse.store import Warehouse


@dataclass(frozen=True)
class LegacyFiles:
    """File paths of a legacy archive. The standard genres are used if ``vocabulary`` is omitted."""

    ratings: str
    items: str
    vocabulary: str | None = None


def convert_legacy_archive(
    spark: SparkSession, source: LegacyFiles, output_dir: str
) -> tuple[str, str]:
    """Convert an archive to the two canonical CSVs in ``output_dir`` and return their paths."""
    require_paths(spark, source.ratings, source.items)
    ratings_csv = f"{output_dir}/ratings.csv"
    movies_csv = f"{output_dir}/movies.csv"
    run_concurrently(
        spark,
        lambda: legacy.convert_ratings(
            spark, source.ratings, ratings_csv, f"{output_dir}/rejected_ratings"
        ),
        lambda: legacy.convert_movies(
            spark,
            source.items,
            source.vocabulary,
            movies_csv,
            f"{output_dir}/rejected_movies",
        ),
    )
    return ratings_csv, movies_csv


def migrate(source: LegacyFiles, staging_dir: str, warehouse: Warehouse) -> LoadResult:
    """Load an archive and build the daily metrics, leaving CSVs and raw tables in ``staging_dir``.

    An archive cannot be corrected and resent, so validation is skipped and rows with missing keys
    are excluded instead of failing the whole load. Those rows remain in the raw tables.
    """
    raw_zone = RawZone(warehouse.spark, staging_dir)
    raw_zone.ingest(*convert_legacy_archive(warehouse.spark, source, staging_dir))
    raw_zone.require_columns()
    load_result = load_rows(warehouse, raw_zone.ratings(), raw_zone.movies())
    materialize_daily_metrics(warehouse)
    return load_result
