"""Forecast daily votes per genre for the coming weeks.

A forecast is the genre's recent weekly volume times the weekday's share of a week. Both are
exponentially weighted means. The shares are pooled over all genres and decay slowly, because
weekly seasonality is shared and stable; the volume is estimated per genre and decays quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lit,
    pmod,
    when,
    zeroifnull,
)

from starhouse.functions.dates import get_latest_rating_date
from starhouse.functions.genres import distinct_genres
from starhouse.functions.ratings import is_vote
from starhouse.learning.measures import write_measures
from starhouse.scratch import materialize, materialize_observed

# Exponential decay factors, applied per week of age.
VOLUME_DECAY = 0.75
SEASONALITY_DECAY = 0.97

DAYS_PER_WEEK = 7


def forecast_genre_votes(
    facts: DataFrame, movies: DataFrame, metrics_path: str, horizon_days: int = 28
) -> DataFrame:
    """Backtest on the last ``horizon_days`` of the facts, returning forecast and actual votes.

    Writes the absolute error to ``metrics_path``, along with that of a seasonal naive baseline
    that repeats the last training week.
    """
    latest_date = get_latest_rating_date(facts)
    forecast_start = date_sub(latest_date, horizon_days - 1)
    daily_votes = (
        facts.filter(is_vote())
        .groupBy("movie_id", datediff("rating_date", forecast_start).alias("day"))
        .count()
        .join(movies, "movie_id")
        .withColumn("genre", explode(distinct_genres()))
        .groupBy("genre", "day")
        .agg(F.sum("count").alias("votes"))
    )
    daily_votes = materialize(daily_votes, "genre-days")

    weekday = col("day") % DAYS_PER_WEEK
    forecast_df = (
        _fit_seasonal_model(daily_votes.filter("day < 0"))
        .withColumn("day", explode(lit(list(range(horizon_days)))))
        .join(daily_votes, ["genre", "day"], "left")
        .select(
            "genre",
            date_add(forecast_start, "day").alias("rating_date"),
            zeroifnull("votes").alias("votes"),
            (col("weekly_votes") * col("shares")[weekday]).alias("forecast"),
            col("last_week")[weekday].alias("repeated"),
        )
    )
    forecast_df, error_metrics = materialize_observed(
        forecast_df,
        "forecast",
        error=expr("sum(abs(forecast - votes))"),
        baseline_error=expr("sum(abs(repeated - votes))"),
    )
    write_measures(facts.sparkSession, metrics_path, **error_metrics)
    return forecast_df.drop("repeated")


def _fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Return ``weekly_votes``, weekday ``shares`` and ``last_week`` daily votes for each genre."""
    age_weeks = floor((-1 - col("day")) / DAYS_PER_WEEK)

    def decay_votes(decay: float) -> Column:
        return col("votes") * F.pow(decay, age_weeks)

    def sum_by_weekday(votes: Column) -> list[Column]:
        weekday = pmod("day", DAYS_PER_WEEK)
        return [
            zeroifnull(F.sum(when(weekday == n, votes))) for n in range(DAYS_PER_WEEK)
        ]

    # Add-one smoothing keeps the shares defined when the weighted history decays to zero.
    smoothed_votes = [
        votes + 1 for votes in sum_by_weekday(decay_votes(SEASONALITY_DECAY))
    ]
    shares = history.agg(
        array(*(votes / sum(smoothed_votes) for votes in smoothed_votes))
    ).scalar()
    total_weight = (1 - F.pow(VOLUME_DECAY, F.max(age_weeks) + 1)) / (1 - VOLUME_DECAY)
    return (
        history.groupBy("genre")
        .agg(
            (F.sum(decay_votes(VOLUME_DECAY)) / total_weight).alias("weekly_votes"),
            array(*sum_by_weekday(when(age_weeks == 0, col("votes")))).alias(
                "last_week"
            ),
        )
        .withColumn("shares", shares)
    )
