"""ML jobs over a data directory. Models and auxiliary tables are written under the scratch root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.learning import (
    forecast,
    genres,
    lapse,
    segments,
)
from starhouse.scratch import new_scratch_path
from starhouse.sources.tables import Tables

# Train/test split: models are trained on facts before this date and evaluated on the rest.
CUTOFF_DATE = date(1999, 7, 1)


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genre distribution of the movies they rate."""
    tables = Tables(spark, data_dir)
    summary_path = new_scratch_path(spark, "segments")
    return segments.segment_users_by_genre(tables.facts, tables.movies, summary_path)


def user_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn (180 days of inactivity) for users active in the first half of 1999."""
    metrics_path = new_scratch_path(spark, "lapse-measures")
    return lapse.predict_churn(Tables(spark, data_dir).facts, CUTOFF_DATE, metrics_path)


def missing_genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for unlabelled movies, based on the other movies their voters rated."""
    tables = Tables(spark, data_dir)
    suggestions_path = new_scratch_path(spark, "genre-suggestions")
    return genres.suggest_genres(tables.facts, tables.movies, suggestions_path)


def genre_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last four weeks of daily votes per genre, alongside the actual votes."""
    tables = Tables(spark, data_dir)
    metrics_path = new_scratch_path(spark, "forecast-measures")
    return forecast.forecast_genre_votes(tables.facts, tables.movies, metrics_path)
