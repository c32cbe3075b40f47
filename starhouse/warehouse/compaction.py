"""Small-file compaction for the fact table.

Every load adds a small file spanning all movies to each affected month partition. Reads by date
then open many files, and reads by movie cannot skip any. Compaction rewrites these partitions.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, zeroifnull

from starhouse.functions.dates import month_start
from starhouse.functions.ratings import rating_nan_to_null
from starhouse.session import get_shuffle_partitions
from starhouse.warehouse.facts import MONTH_COLUMN, FactTable

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# A month is fragmented when its file count exceeds this multiple of the ideal count for its size.
TOLERATED_FILES = 3


def find_fragmented_months(
    table: FactTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[int, int]:
    """Return the size in bytes of each month with too many files, reading only file metadata."""
    listing = table.spark.read.format("binaryFile").load(table.path)
    if MONTH_COLUMN not in listing.columns:
        return {}
    month_stats = listing.groupBy(MONTH_COLUMN).agg(
        F.sum("length").alias("bytes"), count("*").alias("files")
    )
    is_fragmented = col("files") > TOLERATED_FILES * ceil(col("bytes") / target_bytes)
    return dict(
        month_stats.filter(is_fragmented).select(MONTH_COLUMN, "bytes").collect()
    )


def compact(table: FactTable, target_bytes: int = TARGET_FILE_BYTES) -> list[int]:
    """Rewrite fragmented months sorted by movie and return those months. The data is unchanged."""
    table.recover()
    sizes = find_fragmented_months(table, target_bytes)
    if sizes:
        parallelism = min(len(sizes), get_shuffle_partitions(table.spark))
        table.rewrite(
            list(sizes), max(math.ceil(sum(sizes.values()) / target_bytes), parallelism)
        )
        logger.info("compacted %d months", len(sizes))
    return sorted(sizes)


def monthly_control_totals(facts: DataFrame) -> DataFrame:
    """Compute the monthly control totals that compaction must preserve."""
    return facts.groupBy(month_start().alias("month_start")).agg(
        count("*").alias("facts"),
        count_distinct("user_id").alias("users"),
        count_distinct("movie_id").alias("movies"),
        zeroifnull(F.sum(rating_nan_to_null())).alias("rating_sum"),
    )


def file_counts(table: FactTable) -> DataFrame:
    """Count the data files that contain each month's rows."""
    by_month = table.scan_in_place().groupBy(month_start().alias("month_start"))
    return by_month.agg(count_distinct("_metadata.file_path").alias("files"))
