"""End-to-end jobs over a data directory.

The directory is treated as read-only. Its archived files are restored under the scratch root,
where the jobs run against a new warehouse or a copy of the existing one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.concurrency import run_concurrently
from starhouse.operators.reshape import union_with_label
from starhouse.operators.skew import lookup_join
from starhouse.plans import backlog, migration
from starhouse.quality.integrity import movie_control_totals
from starhouse.reports import rankings
from starhouse.reports.dashboard import load_dashboard
from starhouse.schemas import FACT_KEY, MOVIES_HEADER, RATINGS_HEADER
from starhouse.scratch import new_scratch_path
from starhouse.sources.archive import restore_deliveries, restore_lines
from starhouse.sources.csv_files import COMMON_NA_VALUES
from starhouse.sources.parquet import write_table
from starhouse.sources.raw import RawZone
from starhouse.sources.tables import Tables
from starhouse.warehouse import load


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV delivery as a raw snapshot and return the union of all snapshots."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "ingest")
    deliveries = restore_deliveries(
        tables.rating_records, tables.movie_records, f"{scratch_dir}/inbox"
    )
    ratings, movies = backlog.read_raw_snapshots(
        spark, backlog.land(spark, deliveries, f"{scratch_dir}/raw")
    )
    return union_with_label(
        "table_name",
        ratings=ratings.select("batch_no", *RATINGS_HEADER.values()),
        movies=movies.select("batch_no", *MOVIES_HEADER.values()),
    )


def csv_missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV deliveries, treating markers such as NA as null, and count nulls by cause."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "audit")
    deliveries = restore_deliveries(
        tables.rating_records, tables.movie_records, f"{scratch_dir}/inbox"
    )
    backlog.land(spark, deliveries, f"{scratch_dir}/raw", COMMON_NA_VALUES)
    return backlog.audit_null_fields(spark, deliveries, COMMON_NA_VALUES)
