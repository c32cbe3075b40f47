"""Parse pipe-delimited genre lists and build them from flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    nullif,
    split,
    when,
    zip_with,
)

NO_GENRES = "(no genres listed)"


def split_genres(name: str = "genres") -> Column:
    """Split on pipes, keeping duplicate and empty entries; return null for null or empty input."""
    return split(nullif(col(name), lit("")), r"\|")


def distinct_genres(name: str = "genres") -> Column:
    """Return the distinct non-empty genres, preserving case and whitespace."""
    return array_distinct(array_remove(split_genres(name), ""))


def named_genres(name: str = "genres") -> Column:
    """Return ``distinct_genres`` without the ``NO_GENRES`` placeholder."""
    return array_remove(distinct_genres(name), NO_GENRES)


def flags_to_genres(flags: Column, names: Sequence[str]) -> Column:
    """Join the genre names whose flag is 1 with pipes, or return ``NO_GENRES`` if none is set."""
    vocabulary = split(lit("|".join(names)), r"\|")
    selected = zip_with(flags, vocabulary, lambda flag, name: when(flag == 1, name))
    return coalesce(nullif(array_join(selected, "|"), lit("")), lit(NO_GENRES))
