"""Data quality audits for delivered files and raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from starhouse.functions.numbers import extract_decimal_text
from starhouse.functions.ratings import (
    MAX_STARS,
    MIN_STARS,
    floor_to_half_star,
    is_vote,
    rating_nan_to_null,
)
from starhouse.functions.records import parse_csv_fields, is_blank
from starhouse.schemas import FACT_KEY


def header_report(records: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Report missing columns, extra columns and the record count per delivery and header."""
    expected_cols = lit(list(required_cols))
    actual_cols = array_remove(parse_csv_fields(col("header_text")), "")

    def format_difference(col_names: Column, exclude: Column) -> Column:
        return array_join(sort_array(array_except(col_names, exclude)), ",")

    return (
        records.groupBy("batch_no", "header_text")
        .agg(count_if(~is_blank(col("line_text"))).alias("records"))
        .select(
            "batch_no",
            "header_text",
            format_difference(expected_cols, exclude=actual_cols).alias(
                "missing_columns"
            ),
            format_difference(actual_cols, exclude=expected_cols).alias(
                "extra_columns"
            ),
            (format_difference(expected_cols, exclude=actual_cols) == "").alias(
                "passed"
            ),
            "records",
        )
    )


def field_report(
    raw_fields: DataFrame, text_cols: Sequence[str], na_values: Sequence[str]
) -> DataFrame:
    """Count populated fields, and missing fields by cause, for each delivery and column.

    ``raw_fields`` holds ``batch_no`` and the unparsed columns, null only where a field is absent.
    Columns not in ``text_cols`` must contain decimal numbers.
    """
    field = col("field")
    is_text = col("column_name").isin(*text_cols)
    state = (
        when(field.isNull(), "absent")
        .when(field == "", "empty")
        .when(field.isin(*na_values), "word")
        .when(~is_text & extract_decimal_text(field).isNull(), "unreadable")
        .otherwise("present")
    )
    states = ("absent", "empty", "word", "unreadable", "present")
    return (
        raw_fields.unpivot("batch_no", None, "column_name", "field")
        .groupBy("batch_no", "column_name", state.alias("state"))
        .count()
        .groupBy("batch_no", "column_name")
        .agg(*(expr(f"sum(if(state = '{s}', count, 0)) AS {s}_fields") for s in states))
    )


def find_duplicate_keys(raw_ratings: DataFrame) -> DataFrame:
    """Find duplicate keys within each delivery and flag those with conflicting ratings."""
    rating = rating_nan_to_null()
    is_partially_null = count(rating).between(1, count("*") - 1)
    return (
        raw_ratings.groupBy("batch_no", *FACT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            min_by(rating, "row_id").alias("first_rating"),
            max_by(rating, "row_id").alias("last_rating"),
            (is_partially_null | ~F.min(rating).eqNullSafe(F.max(rating))).alias(
                "conflicting"
            ),
        )
        .filter("copies > 1")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns per delivery: missing and distinct counts, min/max value or string length."""
    dtypes = dict(df.dtypes)

    def build_profile(col_name: str) -> Column:
        value = (
            rating_nan_to_null(col_name)
            if dtypes[col_name] in ("float", "double")
            else col(col_name)
        )
        value_or_length = length(value) if dtypes[col_name] == "string" else value
        return struct(
            lit(col_name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing"),
            count_distinct(value).alias("distinct_values"),
            F.min(value_or_length).cast("double").alias("min_value"),
            F.max(value_or_length).cast("double").alias("max_value"),
        )

    profiles = df.groupBy("batch_no").agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles.select("batch_no", inline("profiles"))


def rating_drift(facts: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Compare each delivery's rating distribution with the warehouse's, in half-star bins.

    ``distance`` is the total variation distance: 0 for equal distributions, 1 for disjoint ones.
    """
    rating_bins = [
        half_stars / 2 for half_stars in range(2 * MIN_STARS, 2 * MAX_STARS + 1)
    ]
    histogram = array(
        *(count_if(floor_to_half_star() == stars) for stars in rating_bins)
    )
    batch_window = Window.partitionBy("batch_no")

    def normalize_counts(count_col: str) -> Column:
        return coalesce(
            try_divide(count_col, F.sum(count_col).over(batch_window)), lit(0.0)
        )

    return (
        raw_ratings.filter(is_vote())
        .groupBy("batch_no")
        .agg(lit(rating_bins).alias("stars"), histogram.alias("votes"))
        .withColumn("stored", facts.filter(is_vote()).agg(histogram).scalar())
        .select("batch_no", inline(arrays_zip("stars", "votes", "stored")))
        .withColumns(
            {
                "share": normalize_counts("votes"),
                "stored_share": normalize_counts("stored"),
            }
        )
        .withColumn(
            "distance", F.sum(expr("abs(share - stored_share) / 2")).over(batch_window)
        )
        .drop("stored")
    )
