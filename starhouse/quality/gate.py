"""Quality checks that a delivery must pass before loading. All checks share one scan per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from starhouse.errors import QualityCheckError
from starhouse.functions.ratings import MAX_STARS, MIN_STARS
from starhouse.operators.reshape import union_all
from starhouse.schemas import FACT_KEY

# Maps each check to its rejection reason, ordered from most to least informative.
FAILURE_REASONS = {
    "rating_range": "rating_range",
    "rating_user_id": "rating_keys",
    "rating_movie_id": "rating_keys",
    "rating_ts": "rating_keys",
    "rating_duplicates": "rating_duplicates",
    "movie_id": "movie_fields",
    "movie_title": "movie_fields",
}


def count_out_of_range(col_name: str, min_value: float, max_value: float) -> Column:
    """Return an aggregate counting values that are null, NaN or outside the inclusive range."""
    return count("*") - count_if(col(col_name).between(min_value, max_value))


def count_nulls(col_name: str) -> Column:
    """Return an aggregate counting nulls. Empty strings do not count as null."""
    return count_if(isnull(col_name))


def count_duplicates(keys: Sequence[str]) -> Column:
    """Return an aggregate counting duplicate rows, excluding the first row for each key.

    Keys are wrapped in a struct so that nulls compare as equal.
    """
    return count("*") - count_distinct(struct(*keys))


def check_deliveries(raw_ratings: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Return the violation count per ``batch_no`` and check, and whether the delivery passed."""
    rating_violations = raw_ratings.groupBy("batch_no").agg(
        count_out_of_range("rating", MIN_STARS, MAX_STARS).alias("rating_range"),
        count_nulls("user_id").alias("rating_user_id"),
        count_nulls("movie_id").alias("rating_movie_id"),
        count_nulls("rating_ts").alias("rating_ts"),
        count_duplicates(FACT_KEY).alias("rating_duplicates"),
    )
    movie_violations = raw_movies.groupBy("batch_no").agg(
        count_nulls("movie_id").alias("movie_id"),
        count_nulls("title").alias("movie_title"),
    )
    return (
        union_all([rating_violations, movie_violations])
        .groupBy("batch_no")
        .agg(*(zeroifnull(F.sum(check)).alias(check) for check in FAILURE_REASONS))
        .withColumn("delivery_passed", greatest(*FAILURE_REASONS) == 0)
        .unpivot(
            ["batch_no", "delivery_passed"],
            list(FAILURE_REASONS),
            "check_name",
            "violations",
        )
        .withColumn("passed", col("violations") == 0)
        .select("batch_no", "check_name", "violations", "passed", "delivery_passed")
    )


def enforce_quality_checks(raw_ratings: DataFrame, raw_movies: DataFrame) -> None:
    """Validate both tables as one delivery, raising ``QualityCheckError`` with all failures."""
    report = check_deliveries(
        raw_ratings.withColumn("batch_no", lit(0)),
        raw_movies.withColumn("batch_no", lit(0)),
    )
    violation_counts = {row.check_name: row.violations for row in report.collect()}
    failed_checks = {
        check: violation_counts[check]
        for check in FAILURE_REASONS
        if violation_counts.get(check)
    }
    if failed_checks:
        raise QualityCheckError(
            FAILURE_REASONS[next(iter(failed_checks))], failed_checks
        )
