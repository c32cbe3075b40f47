"""Small helpers around Parquet reads and writes."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.sources import files


def read_parquet(spark: SparkSession, schema: str | StructType, path: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def create_small_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer sees the rows and no worker starts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, schema, [])


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    return rows.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count observation. After a write, read it with ``observation.get["rows"]``."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


def write_table(rows: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table with a ``_SUCCESS`` marker and return a DataFrame that reads it.

    Raise if the path already exists, unless ``replace`` is true.
    """
    writer = files.safe_overwrite_writer(rows, path) if replace else rows.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        path
    )
    return read_parquet(rows.sparkSession, rows.schema, path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a finished ``write_table`` call."""
    return files.exists(spark, f"{path}/_SUCCESS")
