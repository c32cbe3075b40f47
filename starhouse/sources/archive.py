"""Restore delivered files from the archive tables that store their lines.

The ingestion and legacy conversion jobs read files in their original delivery format. Restoring
an archive to files lets the same jobs reprocess it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lag,
    lpad,
    regexp_replace,
    spark_partition_id,
    translate,
    when,
)

from starhouse.concurrency import run_concurrently
from starhouse.functions.records import is_blank, has_valid_quoting
from starhouse.schemas import MOVIES_HEADER, RATINGS_HEADER
from starhouse.session import get_shuffle_partitions
from starhouse.sources import files

_DELIVERY_PREFIX = "batch_no="


@dataclass(frozen=True)
class Delivery:
    """The two input paths of a delivery, each a CSV file or a directory of part files."""

    batch_no: int
    ratings_csv: str
    movies_csv: str


def restore_lines(lines: DataFrame, path: str) -> str:
    """Write ``line_bytes`` unchanged to a new directory in ``line_id`` order; return its path."""
    lines.orderBy("line_id").select(col("line_bytes").cast("string")).write.text(path)
    return path


def restore_csv(records: DataFrame, output_dir: str) -> None:
    """Append the records to ``output_dir`` as CSV part files, partitioned by delivery.

    Part names sort in record order. A new part starts wherever the header changes.
    """
    # Replace malformed quotes with apostrophes so an unclosed quote cannot consume later records.
    text = col("line_text")
    record = when(has_valid_quoting(text), text).otherwise(translate(text, '\n"', " '"))
    # Readers strip a leading byte-order mark (BOM), so double it if it is part of the header.
    header = regexp_replace("header_text", "^\N{BYTE ORDER MARK}", "$0$0")
    header = when(is_blank(header), '""').otherwise(header)

    num_partitions = get_shuffle_partitions(records.sparkSession)
    line_window = Window.partitionBy("batch_no", "range").orderBy("line_id")
    part_id = concat(
        lpad("range", 7, "0"), lpad(count_if("opens").over(line_window), 10, "0")
    )
    (
        records.repartitionByRange(num_partitions, "batch_no", "line_id")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "opens",
            ~lag("header_text").over(line_window).eqNullSafe(col("header_text")),
        )
        .withColumn("part", part_id)
        .withColumn("value", concat_ws("\n", when(col("opens"), header), record))
        .sortWithinPartitions("batch_no", "part", "line_id")
        .select("batch_no", "part", "value")
        .write.mode("append")
        .partitionBy("batch_no", "part")
        .text(output_dir)
    )


def restore_deliveries(
    ratings: DataFrame, movies: DataFrame, output_dir: str
) -> list[Delivery]:
    """Restore both archives to a new directory and return the deliveries in batch order.

    A file with no records has no rows in the archive and is restored as a header-only file.
    """
    spark = ratings.sparkSession
    ratings_dir = f"{output_dir}/ratings"
    movies_dir = f"{output_dir}/movies"
    headers_by_dir = {ratings_dir: RATINGS_HEADER, movies_dir: MOVIES_HEADER}
    run_concurrently(
        spark,
        lambda: restore_csv(ratings, ratings_dir),
        lambda: restore_csv(movies, movies_dir),
    )
    child_names = {
        name
        for parent in headers_by_dir
        for name in files.list_child_names(spark, parent)
    }
    deliveries = []
    for name in child_names:
        if not name.startswith(_DELIVERY_PREFIX):
            continue
        for parent, header in headers_by_dir.items():
            if not files.exists(spark, f"{parent}/{name}"):
                files.write_line(spark, f"{parent}/{name}/header.csv", ",".join(header))
        batch_no = int(name.removeprefix(_DELIVERY_PREFIX))
        deliveries.append(
            Delivery(batch_no, f"{ratings_dir}/{name}", f"{movies_dir}/{name}")
        )
    return sorted(deliveries, key=lambda delivery: delivery.batch_no)
