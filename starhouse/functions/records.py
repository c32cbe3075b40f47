"""Validate and parse CSV records stored in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    trim,
    when,
)

# Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^",\n][^,\n]*+)?+'


def is_blank(text: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(text) == ""


def has_valid_quoting(record: Column) -> Column:
    """Check that every quoted field is closed and line breaks occur only inside quotes."""
    is_plain = ~record.contains('"') & ~record.contains("\n")
    return is_plain | record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted field, starting a multiline record."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+'
    return line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def parse_csv_fields(record: Column) -> Column:
    """Parse a CSV record into a variable-length array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_QUOTED_PATTERN}|[^,]*+)")
    )
    return transform(fields, unquote)
