"""Convert the legacy archive (headerless Latin-1, no quoting) to the canonical CSV files.

Lines are split as plain text because the CSV reader infers the column count from the first line
and would silently misalign the genre flags on lines with more fields.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    decode,
    lit,
    rtrim,
    size,
    split,
    transform,
    trim,
    try_element_at,
)

from starhouse.concurrency import run_concurrently
from starhouse.functions.genres import flags_to_genres
from starhouse.functions.numbers import extract_decimal_text, parse_decimal, parse_long
from starhouse.functions.records import is_blank
from starhouse.sources import files
from starhouse.sources.csv_files import write_csv

logger = logging.getLogger(__name__)

# Default legacy genres in flag order, used when an archive has no vocabulary file.
STANDARD_GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

RATING_FIELD_COUNT = 4
# Fields before the genre flags in a movie line: ID, title, two dates and a URL.
LEADING_MOVIE_FIELD_COUNT = 5


@dataclass(frozen=True)
class ConversionStats:
    """Line counts by conversion outcome. They sum to the number of lines in the input file."""

    written: int
    rejected: int
    skipped: int


def read_lines(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read a Latin-1 file or directory into ``line``, ``position`` and ``fields`` columns."""
    files.require_paths(spark, path)
    decoded = decode(col("value").cast("binary"), "ISO-8859-1")
    lines = spark.read.text(files.literal(path), lineSep="\n").select(
        rtrim(decoded, lit("\r")).alias("line"), files.scan_position().alias("position")
    )
    return lines.withColumn("fields", split("line", separator))


def read_vocabulary(spark: SparkSession, path: str | None) -> list[str]:
    """Return the genre names in file order, which is also the flag order. Genre IDs are ignored."""
    if path is None or not files.exists(spark, path):
        return list(STANDARD_GENRES)
    genres_df = (
        read_lines(spark, path, r"\|")
        .withColumn("name", trim(_field_at(1)))
        .filter((size("fields") > 1) & (col("name") != ""))
        .orderBy("position")
        .select("name")
    )
    # Safe to collect: a movie line has one flag per genre, so this is about the size of one line.
    return [row.name for row in genres_df.collect()]


def convert_ratings(
    spark: SparkSession, source_path: str, csv_path: str, rejects_path: str
) -> ConversionStats:
    """Convert tab-separated ratings to CSV. Skip blank lines and reject lines with extra fields."""
    columns = [
        parse_long(_field_at(1)).alias("userId"),
        parse_long(_field_at(2)).alias("movieId"),
        extract_decimal_text(_field_at(3)).alias("rating"),
        parse_long(_field_at(4)).alias("timestamp"),
    ]
    lines = read_lines(spark, source_path, "\t").withColumns(
        {
            "rejected": size("fields") > RATING_FIELD_COUNT,
            "skipped": is_blank(col("line")),
        }
    )
    return _convert_lines(lines, columns, csv_path, rejects_path)


def convert_movies(
    spark: SparkSession,
    source_path: str,
    vocabulary_path: str | None,
    csv_path: str,
    rejects_path: str,
) -> ConversionStats:
    """Convert pipe-separated movies to CSV. Reject lines with too few fields for all genre flags.

    The flags are read from the end of the line because the number of unused fields varies.
    """
    lines = read_lines(spark, source_path, r"\|")
    genres = read_vocabulary(spark, vocabulary_path)
    flags = transform(
        F.slice("fields", -max(len(genres), 1), len(genres)), parse_decimal
    )
    columns = [
        parse_long(_field_at(1)).alias("movieId"),
        _field_at(2).alias("title"),
        flags_to_genres(flags, genres).alias("genres"),
    ]
    has_missing_fields = size("fields") < LEADING_MOVIE_FIELD_COUNT + len(genres)
    lines = lines.withColumns({"rejected": has_missing_fields, "skipped": lit(False)})
    return _convert_lines(lines, columns, csv_path, rejects_path)


def _field_at(index: int) -> Column:
    """Return the field at a 1-based index (-1 is the last), or null if it is out of range."""
    return try_element_at("fields", lit(index))


def _convert_lines(
    lines: DataFrame, columns: list[Column], csv_path: str, rejects_path: str
) -> ConversionStats:
    # The load resolves conflicts by line order, so the CSV part files must preserve it.
    valid_df = (
        lines.filter("NOT rejected AND NOT skipped")
        .orderBy("position")
        .select(*columns)
    )
    observation = Observation()
    metrics = [count_if(name).alias(name) for name in ("rejected", "skipped")]
    rejected_df = lines.observe(observation, *metrics).filter("rejected").select("line")
    written_count, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_csv(valid_df, csv_path),
        lambda: files.export_writer(rejected_df, rejects_path).text(rejects_path),
    )
    stats = ConversionStats(written_count, **observation.get)
    logger.info("%s: %s", csv_path, stats)
    return stats
