"""Queries that run the abuse detectors on a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.abuse import accounts, bursts, lockstep
from starhouse.sources.tables import Tables


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily vote bursts per movie and compare them with the preceding period."""
    facts = Tables(spark, data_dir).facts
    return bursts.add_voter_counts(bursts.detect_burst_days(facts), facts)


def lockstep_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that rated five or more movies identically, each within 15 minutes."""
    return lockstep.lockstep_raters(Tables(spark, data_dir).facts)


def fake_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for anomalies in its timing, ratings and choice of movies."""
    return accounts.score_accounts(Tables(spark, data_dir).facts)


def trusted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies, excluding votes from suspect accounts."""
    tables = Tables(spark, data_dir)
    scores = accounts.score_accounts(tables.facts)
    return accounts.rank_movies_excluding_suspects(tables.facts, tables.movies, scores)
