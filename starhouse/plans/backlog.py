"""Multi-delivery jobs: raw ingestion, backfills and the initial warehouse load."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from starhouse.concurrency import run_concurrently
from starhouse.errors import DeliveryRejectedError, MissingColumnsError
from starhouse.operators.reshape import union_with_label, union_all
from starhouse.plans.delivery import run_delivery
from starhouse.quality.deliveries import field_report
from starhouse.schemas import MOVIES_HEADER, RATINGS_HEADER
from starhouse.sources.archive import Delivery
from starhouse.sources.csv_files import CsvInput
from starhouse.sources.parquet import create_empty_df, create_small_df
from starhouse.sources.raw import (
    RAW_MOVIES_SCHEMA,
    RAW_RATINGS_SCHEMA,
    LandedDelivery,
    RawZone,
)
from starhouse.warehouse.load import load_deliveries
from starhouse.warehouse.metrics import fact_totals, materialize_daily_metrics
from starhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "batch_no int, outcome string, "
    "movies bigint, users bigint, facts bigint, days bigint, rating_sum double"
)


def land(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    raw_root: str,
    na_values: Sequence[str] = (),
) -> dict[int, RawZone]:
    """Ingest each delivery as a raw snapshot under ``raw_root``, overwriting any existing one."""
    raw_zones = {
        d.batch_no: RawZone(spark, f"{raw_root}/delivery-{d.batch_no}")
        for d in deliveries
    }

    def ingest(delivery: Delivery) -> None:
        raw_zones[delivery.batch_no].ingest(
            delivery.ratings_csv, delivery.movies_csv, na_values
        )

    run_concurrently(spark, *(partial(ingest, delivery) for delivery in deliveries))
    return raw_zones


def audit_null_fields(
    spark: SparkSession, deliveries: Sequence[Delivery], na_values: Sequence[str]
) -> DataFrame:
    """Count the fields that are ingested as null, by file, required column and cause."""

    def build_report(paths: list[str], columns: list[str]) -> DataFrame:
        sources = run_concurrently(
            spark, *(partial(CsvInput.at, spark, path) for path in paths)
        )
        sources_by_batch = dict(zip((d.batch_no for d in deliveries), sources)) or {
            0: CsvInput(spark, {})
        }
        raw_fields = union_all(
            source.read(columns, keep_empty=True).select(
                lit(batch_no).alias("batch_no"), *columns
            )
            for batch_no, source in sources_by_batch.items()
        )
        return field_report(raw_fields, ["title", "genres"], na_values)

    return union_with_label(
        "table_name",
        ratings=build_report([d.ratings_csv for d in deliveries], list(RATINGS_HEADER)),
        movies=build_report([d.movies_csv for d in deliveries], list(MOVIES_HEADER)),
    )


def read_raw_snapshots(
    spark: SparkSession, raw_zones: dict[int, RawZone]
) -> tuple[DataFrame, DataFrame]:
    """Read the ratings and movies from all snapshots, tagging each row with its ``batch_no``."""
    rating_dfs = [create_empty_df(spark, f"{RAW_RATINGS_SCHEMA}, batch_no int")]
    movie_dfs = [create_empty_df(spark, f"{RAW_MOVIES_SCHEMA}, batch_no int")]
    for batch_no, raw_zone in raw_zones.items():
        rating_dfs.append(raw_zone.ratings().withColumn("batch_no", lit(batch_no)))
        movie_dfs.append(raw_zone.movies().withColumn("batch_no", lit(batch_no)))
    return union_all(rating_dfs), union_all(movie_dfs)


def bootstrap(
    deliveries: Sequence[Delivery], raw_root: str, warehouse: Warehouse
) -> dict[int, str]:
    """Bulk load deliveries into the warehouse, bypassing the quality gate.

    Returns the rejection reason for each rejected delivery, keyed by batch number.
    """
    accepted_zones, rejection_reasons = {}, {}
    for batch_no, raw_zone in land(warehouse.spark, deliveries, raw_root).items():
        try:
            raw_zone.require_columns()
            accepted_zones[batch_no] = raw_zone
        except MissingColumnsError as error:
            logger.warning("refused delivery %d: %s", batch_no, error)
            rejection_reasons[batch_no] = error.reason
    load_result = load_deliveries(
        warehouse, *read_raw_snapshots(warehouse.spark, accepted_zones)
    )
    materialize_daily_metrics(warehouse)
    return rejection_reasons | dict.fromkeys(load_result.refused, "missing_keys")


def backfill_deliveries(
    deliveries: Sequence[Delivery], raw_zone: RawZone, warehouse: Warehouse
) -> DataFrame:
    """Process deliveries in order, returning each outcome and the resulting warehouse stats."""
    run_log, stats = [], None
    for delivery in deliveries:
        rejection = run_delivery(
            delivery.ratings_csv, delivery.movies_csv, raw_zone, warehouse
        ).refusal
        if stats is None or not rejection:
            stats = _collect_warehouse_stats(warehouse.create())
        run_log.append(
            (delivery.batch_no, rejection.reason if rejection else "loaded", *stats)
        )
    return create_small_df(warehouse.spark, RUN_LOG_SCHEMA, run_log)


def load_in_stages(
    ratings: DataFrame, movies: DataFrame, warehouse: Warehouse
) -> dict[int, str]:
    """Run the validate, load and admin stages separately on landed deliveries.

    Validates all deliveries concurrently, loads the valid ones in order, then refreshes the daily
    metrics once. Returns the rejection reason for each rejected delivery, keyed by batch number.
    """

    def run_stage(stage: str, batch_no: int) -> DeliveryRejectedError | None:
        delivery = LandedDelivery(ratings, movies, batch_no)
        return run_delivery(None, None, delivery, warehouse, only=stage).refusal

    batches = ratings.select("batch_no").union(movies.select("batch_no")).distinct()
    batch_numbers = sorted(batch_no for (batch_no,) in batches.collect())
    validation_errors = run_concurrently(
        warehouse.spark, *(partial(run_stage, "validate", n) for n in batch_numbers)
    )
    rejections = {
        n: error or run_stage("load", n)
        for n, error in zip(batch_numbers, validation_errors)
    }
    run_stage("admin", max(batch_numbers, default=0))
    rejection_reasons = {
        batch_no: rejection.reason
        for batch_no, rejection in rejections.items()
        if rejection
    }
    logger.info(
        "loaded %d deliveries; refused: %s",
        len(batch_numbers) - len(rejection_reasons),
        rejection_reasons,
    )
    return rejection_reasons


def _collect_warehouse_stats(warehouse: Warehouse) -> Row:
    return (
        fact_totals(warehouse)
        .select(
            warehouse.movies.read().agg(count("*")).scalar().alias("movies"),
            warehouse.users.read().agg(count("*")).scalar().alias("users"),
            "*",
        )
        .first()
    )
