"""Read a corpus directory of documents and related tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from starhouse.scratch import materialize


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in a corpus directory."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Training documents: ``doc_id``, ``text`` and any extra columns."""
        return rebalance_scan(self._read("documents"))

    @property
    def benchmark(self) -> DataFrame:
        """Test items that must be excluded from the training data: ``item_id``, ``text``."""
        return self._read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Quality labels for a subset of documents: ``doc_id`` and a ``quality`` of 0 or 1."""
        return self._read("labels")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: ``page_id``, ``url``, ``html``."""
        return self._read("pages")


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition and materialize a scan if a few large row groups would leave cores idle.

    Spark splits files by size, but each Parquet row group is read by a single split. A table is
    only rewritten if it has fewer row groups than half the number of cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) >= n_cores:
        return df
    metadata = df.metadataColumn("_metadata")
    splits = df.select(metadata["file_path"], metadata["file_block_start"])
    n_tasks = min(df.rdd.getNumPartitions(), n_cores)
    if n_tasks <= 2 or 2 * splits.distinct().count() >= n_tasks:
        return df
    return materialize(df.repartition(n_cores), "spread")


def clean_text(text: Column | str) -> Column:
    """Normalize text to the non-null, valid UTF-8 string that all operators expect."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
