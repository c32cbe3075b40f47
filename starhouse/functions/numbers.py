"""Parse and format numeric text. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    rtrim,
    substring_index,
    trim,
    when,
    zeroifnull,
)

# A plain cast would also accept strings such as "nan" and "inf", and suffixes as in "4f".
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++) *+\z"


def extract_decimal_text(text: Column) -> Column:
    """Return the trimmed text if it is a valid decimal number, otherwise null."""
    return when(text.rlike(_DECIMAL_PATTERN), trim(text))


def parse_decimal(text: Column) -> Column:
    """Parse decimal text as a double, ignoring surrounding spaces; return null if invalid."""
    return extract_decimal_text(text).cast("double")


def parse_long(text: Column) -> Column:
    """Parse the integer part of decimal text; return null if invalid or on 64-bit overflow.

    The fraction is removed from the string because casting via double would corrupt large ids.
    """
    digits = substring_index(trim(text), ".", 1)
    integer_part = when(digits.isin("", "+", "-"), lit(0)).otherwise(
        digits.try_cast("bigint")
    )
    return when(text.rlike(_DECIMAL_PATTERN), integer_part)


def format_decimal(number: Column) -> Column:
    """Format a 32-bit float without scientific notation so ``parse_decimal`` accepts it."""
    text = number.cast("string")
    fixed_point = rtrim(format_string("%.64f", number.cast("double")), lit("0"))
    return when(text.contains("E"), fixed_point).otherwise(text)


def zero_if_null(name: str) -> Column:
    """Replace nulls, such as those from outer joins or empty sums, with 0, keeping the name."""
    return zeroifnull(name).alias(name)
