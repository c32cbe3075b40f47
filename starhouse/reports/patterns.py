"""Dataset-wide rating patterns: popularity concentration and re-rating transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from starhouse.functions.dates import SECONDS_PER_DAY
from starhouse.functions.ratings import floor_to_half_star, is_vote
from starhouse.operators.reshape import union_with_label
from starhouse.operators.sequences import pair_consecutive_events


def popularity_deciles(facts: DataFrame) -> DataFrame:
    """Compute the cumulative share of fact rows by popularity decile, for movies and for users.

    IDs with the same count are interchangeable, so they are not ranked individually. Instead,
    they are grouped by count and each group is split across the deciles its rank range overlaps.
    A table of n facts has at most sqrt(2n) such groups per entity type.
    """
    counts = union_with_label(
        "entity",
        movie=facts.groupBy("movie_id").count(),
        user=facts.groupBy("user_id").count(),
    )
    by_entity = Window.partitionBy("entity")

    def max_rank(decile: Column) -> Column:
        return ceil(decile * col("all_ids") / 10)

    upper_bound = least("reached", max_rank(col("decile")))
    lower_bound = greatest(col("reached") - col("ids"), max_rank(col("decile") - 1))
    share = F.sum("facts").over(by_entity.orderBy("decile")) / F.sum("facts").over(
        by_entity
    )
    return (
        counts.groupBy("entity", "count")
        .agg(count("*").alias("ids"))
        .withColumn("reached", F.sum("ids").over(by_entity.orderBy(desc("count"))))
        .withColumn("all_ids", F.sum("ids").over(by_entity))
        .withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn("members", upper_bound - lower_bound)
        .filter("members > 0")
        .groupBy("entity", "decile")
        .agg(
            F.sum("members").alias("members"),
            F.sum(col("members") * col("count")).alias("facts"),
            F.min("count").alias("min_facts"),
            F.max("count").alias("max_facts"),
        )
        .withColumn("cumulative_share", share)
    )


def rerating_changes(facts: DataFrame) -> DataFrame:
    """Aggregate transitions between half-star levels when a user rates the same movie again."""
    votes = facts.filter(is_vote()).withColumn("stars", floor_to_half_star())
    gap_seconds = col("later.rating_ts").cast("double") - col("earlier.rating_ts")
    from_stars_total = F.sum("changes").over(Window.partitionBy("from_stars"))
    return (
        pair_consecutive_events(votes, ["user_id", "movie_id"], "rating_ts", "stars")
        .groupBy(
            col("earlier.stars").alias("from_stars"),
            col("later.stars").alias("to_stars"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("user_id").alias("users"),
            (avg(gap_seconds) / SECONDS_PER_DAY).alias("avg_gap_days"),
        )
        .withColumn("share", col("changes") / from_stars_total)
    )
