"""Daily time series and rolling metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from starhouse.functions.dates import on_or_after
from starhouse.functions.ratings import (
    mean_from_totals,
    merged_vote_totals,
    vote_totals,
)

WEEK_DAYS = 7
MONTH_DAYS = 30


def daily_series(metrics: DataFrame, since: date | str | None = None) -> DataFrame:
    """Return the daily metrics on or after ``since``, ordered by date."""
    return metrics.filter(on_or_after(since)).orderBy("rating_date")


def latest_days(metrics: DataFrame, count: int = 20) -> DataFrame:
    """Return the metrics for the latest ``count`` days with data, ordered by date."""
    return metrics.orderBy(desc("rating_date")).limit(count).orderBy("rating_date")


def rolling_metrics(facts: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day activity metrics over a continuous date spine.

    Distinct counts are not additive across days, and exploding each user-day into 30 windows
    would be expensive. Instead, a user-day counts toward active users only until that user's
    next active date. User-days can then be pre-aggregated by date and gap, and only that small
    result is exploded across the windows.
    """
    next_date = lead("rating_date").over(
        Window.partitionBy("user_id").orderBy("rating_date")
    )
    totals_by_gap = (
        facts.groupBy("user_id", "rating_date")
        .agg(F.count("*").alias("facts"), *vote_totals())
        .withColumn("gap", least(datediff(next_date, "rating_date"), lit(MONTH_DAYS)))
        .groupBy("rating_date", "gap")
        .agg(
            F.count("*").alias("users"),
            F.sum("facts").alias("facts"),
            *merged_vote_totals(),
        )
    )
    exploded_totals = (
        totals_by_gap.withColumn("age", explode(lit(list(range(MONTH_DAYS)))))
        .withColumn("rating_date", date_add("rating_date", "age"))
        .withColumn("users", when(col("age") < col("gap"), col("users")))
    )

    def sum_over(col_name: str, days: int) -> Column:
        return coalesce(F.sum(when(col("age") < days, col(col_name))), lit(0))

    mean_7d = mean_from_totals(
        sum_over("vote_sum", WEEK_DAYS), sum_over("votes", WEEK_DAYS), 3
    )
    return (
        _build_date_spine(facts)
        .join(exploded_totals, "rating_date", "left")
        .groupBy("rating_date")
        .agg(
            sum_over("facts", 1).alias("ratings_cnt"),
            sum_over("users", 1).alias("users_active"),
            sum_over("facts", WEEK_DAYS).alias("ratings_7d"),
            sum_over("users", WEEK_DAYS).alias("users_7d"),
            sum_over("users", MONTH_DAYS).alias("users_30d"),
            mean_7d.alias("avg_rating_7d"),
        )
    )


def _build_date_spine(facts: DataFrame) -> DataFrame:
    """Generate one row per day from the earliest to the latest rating date, inclusive."""
    epoch_day = unix_date("rating_date")
    days = facts.select(
        explode(sequence(F.min(epoch_day), F.max(epoch_day))).alias("day_no")
    )
    return days.select(date_from_unix_date("day_no").alias("rating_date"))
