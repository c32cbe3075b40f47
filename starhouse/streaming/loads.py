"""Streaming jobs for CSV ingestion and warehouse loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract

from starhouse.concurrency import run_concurrently
from starhouse.operators.merge import last_per_key, get_rows_to_insert, upsert
from starhouse.schemas import (
    DIM_MOVIE_SCHEMA,
    FACT_KEY,
    FACT_RATING_SCHEMA,
    RATINGS_HEADER,
)
from starhouse.scratch import cached
from starhouse.sources.csv_files import CsvInput
from starhouse.sources.raw import RAW_RATINGS_SCHEMA, read_ratings
from starhouse.streaming.job import StreamJob
from starhouse.streaming.sinks import LogTable, StateTable
from starhouse.warehouse.load import ROW_ORDER, to_facts
from starhouse.warehouse.quarantine import rejection_reason
from starhouse.warehouse.store import Warehouse

MAX_FILES_PER_BATCH = 1_000


def stream_file_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the ``path`` of each new file under ``input_dir`` without reading its contents."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH)
        # Moved files keep their modification time, so the default age limit could skip them.
        .option("maxFileAge", "36500d")
        .load(input_dir)
        .select("path")
    )


class CsvIngest(StreamJob):
    """Ingests ratings from ``stream_file_paths``, routing records to the raw table or quarantine.

    A CSV stream would map every file to one schema by position, but headers vary between files.
    The stream therefore contains paths, and each micro-batch parses its files by header. The
    delivery number comes from a directory such as ``batch_no=7`` in the file path.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = f"batch_no int, {RAW_RATINGS_SCHEMA}"
        self.accepted = LogTable(spark, f"{root}/ratings_raw", schema)
        self.quarantine = LogTable(
            spark, f"{root}/quarantine", f"{schema}, status string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        source = CsvInput.of_files(self.spark, [row.path for row in batch_df.collect()])
        valid_header_df, bad_header_df = map(
            read_ratings, source.split_by_columns(RATINGS_HEADER)
        )
        batch_no = regexp_extract("row_id.file", r".*/batch_no=(-?\d+)/", 1).try_cast(
            "int"
        )
        records = (
            valid_header_df.withColumn("status", rejection_reason())
            .unionByName(bad_header_df.withColumn("status", lit("bad_header")))
            .withColumn("batch_no", batch_no)
        )
        with cached(records):
            run_concurrently(
                self.spark,
                lambda: self.accepted.append(
                    batch_id, records.filter("status IS NULL")
                ),
                lambda: self.quarantine.append(
                    batch_id, records.filter("status IS NOT NULL")
                ),
            )

    def counts(self) -> DataFrame:
        """Return record counts and the sum of accepted ratings by delivery and status."""
        return (
            self.accepted.read()
            .withColumn("status", lit("accepted"))
            .unionByName(
                self.quarantine.read().drop("rating"), allowMissingColumns=True
            )
            .groupBy("batch_no", "status")
            .agg(count("*").alias("records"), F.sum("rating").alias("rating_sum"))
        )


class FactLoad(StreamJob):
    """Inserts incoming ratings and their users into a warehouse.

    Ratings are deduplicated against the fact table, so the stream is stateless. Each micro-batch
    records its new facts in the ``added`` write-ahead log before appending them to the table.
    """

    def __init__(self, warehouse: Warehouse, root: str) -> None:
        super().__init__(warehouse.spark, root)
        self._warehouse = warehouse.create()
        self.added = LogTable(self.spark, f"{root}/added", FACT_RATING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = self._warehouse.facts
        incoming = to_facts(batch_df, *ROW_ORDER)
        self._warehouse.users.insert(incoming)
        if self.added.rows_of(batch_id) is None:
            new_facts = get_rows_to_insert(
                facts.rows_near(incoming), incoming, FACT_KEY, ROW_ORDER
            )
            self.added.append(batch_id, new_facts)
            facts.append(self.added.rows_of(batch_id))
        else:
            # A previous attempt already logged these facts and may have inserted some of them.
            facts.insert(incoming, ROW_ORDER)


class MovieUpsert(StreamJob):
    """Upserts movie records into a catalog seeded from ``existing_movies``.

    Each movie tracks the last ``row_id`` applied to it, so redelivered stale rows are ignored.
    """

    def __init__(self, existing_movies: DataFrame, root: str) -> None:
        super().__init__(existing_movies.sparkSession, root)
        schema = f"{DIM_MOVIE_SCHEMA}, last_row_id bigint"
        self.movies = StateTable(self.spark, f"{root}/dim_movie", schema)
        self.movies.seed(existing_movies.withColumn("last_row_id", lit(None)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current = self.movies.before(batch_id)
        incoming = batch_df.dropna(subset="movie_id").withColumnRenamed(
            "row_id", "last_row_id"
        )
        applied_row_ids = current.select(
            "movie_id", col("last_row_id").alias("applied_row_id")
        )
        updates = (
            last_per_key(incoming, ["movie_id"], ["last_row_id"])
            .join(applied_row_ids, "movie_id", "left")
            .filter("applied_row_id IS NULL OR applied_row_id < last_row_id")
        )
        self.movies.commit(
            batch_id, upsert(current, updates, ["movie_id"], ["last_row_id"])
        )
