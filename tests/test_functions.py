"""Tests for column expressions on edge cases that break naive implementations."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from starhouse.functions import dates, genres, numbers, ratings, records, vectors
from starhouse.sources.parquet import create_small_df
from tests.compare import rows_of

VALUE = "value"


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over ``value`` against (input, expected) pairs."""

    def assert_outputs(dtype, expression, cases):
        input_df = create_small_df(
            spark, f"{VALUE} {dtype}", [(value,) for value, _ in cases]
        )
        assert [actual for (actual,) in rows_of(input_df.select(expression))] == [
            expected for _, expected in cases
        ]

    return assert_outputs


def test_epoch_to_date_uses_utc_and_floors_negative_timestamps(check):
    cases = [
        (0, date(1970, 1, 1)),
        (86_399, date(1970, 1, 1)),
        (86_400, date(1970, 1, 2)),
    ]
    cases += [
        (-1, date(1969, 12, 31)),
        (-86_400, date(1969, 12, 31)),
        (2**63 - 1, None),
    ]
    check("bigint", dates.epoch_to_date(VALUE), cases)


def test_parse_date_returns_none_for_empty_string():
    assert dates.parse_date("") is None
    assert dates.parse_date("1997-01-01") == date(1997, 1, 1)


def test_parse_long_preserves_precision_and_truncates_fractions(check):
    cases = [("12.0", 12), (" 7 ", 7), ("-1.9", -1), ("-.5", 0), ("+3.", 3), ("007", 7)]
    cases += [(f"{2**63 - 1}.999999999999999999999", 2**63 - 1), (str(2**63), None)]
    cases += [
        (text, None) for text in ("", ".", "1 2", "1e3", "0x1", "\t1", "1\n", None)
    ]
    check("string", numbers.parse_long(col(VALUE)), cases)


def test_parse_decimal_returns_null_for_non_numeric_text(check):
    cases = [(" 4.5 ", 4.5), (".5", 0.5)] + [
        (text, None) for text in ("nan", "inf", "4f", "3,5")
    ]
    check("string", numbers.parse_decimal(col(VALUE)), cases)


def test_formatted_floats_round_trip(check):
    round_trip = numbers.parse_decimal(numbers.format_decimal(col(VALUE))).cast("float")
    cases = [(value, True) for value in (4.1, -1.0, 0.0, 1e-5, 1e-45, 3e38)]
    check("float", round_trip == col(VALUE), cases)


def test_missing_and_out_of_range_ratings_are_invalid(check):
    cases = [
        (0.0, False),
        (5.0, False),
        (-0.5, True),
        (5.5, True),
        (None, True),
        (math.nan, True),
    ]
    check("double", ratings.is_invalid_rating(VALUE), cases)


def test_rounded_mean_rounds_half_away_from_zero(spark):
    ratings_df = create_small_df(spark, "rating float", [(1.0,)] * 19 + [(1.5,)])
    means_df = ratings_df.agg(
        ratings.rounded_mean("rating"), ratings.rounded_mean(-col("rating"))
    )
    assert rows_of(means_df) == [(1.03, -1.03)]


def test_parses_split_distinct_and_named_genres(check):
    text = "a||a| b|(no genres listed)"
    tokens = ["a", "", "a", " b", genres.NO_GENRES]
    check(
        "string", genres.split_genres(VALUE), [(text, tokens), ("", None), (None, None)]
    )
    check(
        "string", genres.distinct_genres(VALUE), [(text, ["a", " b", genres.NO_GENRES])]
    )
    check("string", genres.named_genres(VALUE), [(text, ["a", " b"]), ("|", [])])


def test_only_flags_equal_to_one_map_to_genres(check):
    genres_expr = genres.flags_to_genres(col(VALUE), ["A", "B"])
    cases = [([1.0, 1.0], "A|B"), ([0.0, 1.0], "B"), ([2.0, None], genres.NO_GENRES)]
    check("array<double>", genres_expr, cases)
    check(
        "array<double>",
        genres.flags_to_genres(col(VALUE), []),
        [([], genres.NO_GENRES)],
    )


def test_parse_csv_fields_splits_and_unquotes(check):
    cases = [
        (',a,"b,""c""",', ["", "a", 'b,"c"', ""]),
        ("", [""]),
        ('a"b,""', ['a"b', ""]),
    ]
    check("string", records.parse_csv_fields(col(VALUE)), cases)


def test_quoting_validation_handles_short_and_long_records(check):
    cases = [('1,"a\nb"', True), ('1,a"b', True), ('1,"open', False), ("1,a\nb", False)]
    cases += [('"' + 'x""' * 100_000 + '"' + "," * 100_000, True)]
    check("string", records.has_valid_quoting(col(VALUE)), cases)


def test_unit_vectors(check):
    cases = [([3.0, 4.0], [0.6, 0.8]), ([0.0, 0.0], [0.0, 0.0])]
    check("array<double>", vectors.unit(VALUE, 2), cases)
