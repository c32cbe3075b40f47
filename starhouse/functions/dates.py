"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    trunc,
    unix_date,
    year,
)

SECONDS_PER_DAY = 86_400


def time_slot(seconds: int, name: str = "rating_ts") -> Column:
    """Bucket an epoch time into ``seconds``-wide slots by floor division, so -1 is in slot -1."""
    quotient = call_function("div", col(name), lit(seconds))
    return quotient - (col(name) % seconds < 0).cast("long")


def epoch_to_date(name: str = "rating_ts") -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the date range."""
    return date_from_unix_date(time_slot(SECONDS_PER_DAY, name).try_cast("int"))


def month_start(date_col: Column | str = "rating_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_key(date_col: Column | str = "rating_date") -> Column:
    """Return the month as a sortable YYYYMM integer, such as 199701."""
    return year(date_col) * 100 + F.month(date_col)


def epoch_day_to_month_key(epoch_day: int) -> int:
    """Convert days since the Unix epoch to a ``month_key``, for any year."""
    years, month = divmod(
        int(np.datetime64(epoch_day, "D").astype("datetime64[M]").astype(int)), 12
    )
    return (1970 + years) * 100 + month + 1


def get_latest_rating_date(facts: DataFrame) -> Column:
    """Return the latest ``rating_date`` as a literal, or null if there are no facts.

    It is collected as an integer because a millisecond timestamp overflows Python's year range.
    """
    epoch_day = facts.agg(unix_date(F.max("rating_date"))).first()[0]
    return date_from_unix_date(lit(epoch_day).cast("int"))


def parse_date(value: date | str | None) -> date | None:
    """Parse a date or ISO string parameter; return ``None`` if it is missing or empty."""
    if not value:
        return None
    return date.fromisoformat(value) if isinstance(value, str) else value


def on_or_after(since: date | str | None, name: str = "rating_date") -> Column:
    """Build the inclusive start date filter for reports; all rows match if ``since`` is unset."""
    start = parse_date(since)
    return col(name) >= start if start else lit(True)
