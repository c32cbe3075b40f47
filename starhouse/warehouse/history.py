"""Point-in-time views of the warehouse after each delivery, which a regular load does not retain.

Rows are first aggregated by movie and delivery, so window sizes depend on the number of
deliveries, not on how often a movie was delivered or rated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from starhouse.functions.ratings import MIN_VOTES, mean_from_totals, rating_totals
from starhouse.operators.merge import get_rows_to_insert
from starhouse.operators.ranking import top_k_per_group
from starhouse.operators.skew import lookup_join
from starhouse.schemas import FACT_KEY
from starhouse.warehouse.facts import prune_facts_for_batch
from starhouse.warehouse.load import DELIVERY_ORDER, to_facts


def catalog_versions(movies: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Return each movie's stored ``entry`` (title and genres) and its latest entry per delivery.

    The stored entry has a null ``batch_no``, which sorts first.
    """
    entry = struct("title", "genres")
    delivered_versions = (
        raw_movies.dropna(subset="movie_id")
        .groupBy("movie_id", "batch_no")
        .agg(max_by(entry, "row_id").alias("entry"))
    )
    stored_versions = movies.select("movie_id", entry.alias("entry"))
    return delivered_versions.unionByName(stored_versions, allowMissingColumns=True)


def movie_history(movies: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each movie, with validity ranges in batch numbers."""
    version_window = Window.partitionBy("movie_id").orderBy("batch_no")
    next_batch = lead("batch_no").over(version_window)
    return (
        catalog_versions(movies, raw_movies)
        .withColumn(
            "unchanged", lag("entry").over(version_window).eqNullSafe(col("entry"))
        )
        .filter("NOT unchanged")
        .select(
            "movie_id",
            row_number().over(version_window).alias("version_no"),
            "entry.title",
            "entry.genres",
            col("batch_no").alias("from_batch"),
            next_batch.alias("to_batch"),
            next_batch.isNull().alias("is_current"),
        )
    )


def ratings_with_catalog_as_of(
    raw_ratings: DataFrame, movies: DataFrame, raw_movies: DataFrame
) -> DataFrame:
    """Enrich each raw rating with its movie's title and genres as of that delivery.

    The as-of lookup runs once per movie and delivery, and is then equi-joined to the ratings.
    """
    ratings = raw_ratings.dropna(subset="movie_id").select(
        "row_id", "batch_no", "movie_id"
    )
    lookup_keys = ratings.select(
        "movie_id", "batch_no", lit(True).alias("asked")
    ).distinct()
    versions = catalog_versions(movies, raw_movies).select(
        "movie_id", "batch_no", struct("batch_no", "entry.*").alias("state")
    )
    as_of_window = Window.partitionBy("movie_id").orderBy(
        "batch_no", asc_nulls_first("asked")
    )
    as_of_versions = (
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("state", last("state", ignorenulls=True).over(as_of_window))
        .filter("asked")
    )
    origin = (
        when(isnull("state"), "unknown")
        .when(isnull("state.batch_no"), "stored")
        .otherwise("delivered")
    )
    return lookup_join(
        ratings, as_of_versions, ["movie_id", "batch_no"], "left"
    ).select(
        *ratings.columns,
        origin.alias("origin"),
        col("state.batch_no").alias("catalog_batch"),
        "state.title",
        "state.genres",
    )


def ranking_history(
    facts: DataFrame,
    movies: DataFrame,
    raw_ratings: DataFrame,
    raw_movies: DataFrame,
    limit: int = 10,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return the top movies after each delivery.

    Stored facts are aggregated once. Each delivery then adds only the totals of its new facts.
    """
    incoming_facts = to_facts(raw_ratings, *DELIVERY_ORDER)
    new_facts = get_rows_to_insert(
        prune_facts_for_batch(facts, incoming_facts),
        incoming_facts,
        FACT_KEY,
        DELIVERY_ORDER,
    )
    events = (
        new_facts.groupBy("movie_id", "batch_no")
        .agg(*rating_totals())
        .unionByName(
            facts.groupBy("movie_id").agg(*rating_totals()), allowMissingColumns=True
        )
        .unionByName(catalog_versions(movies, raw_movies), allowMissingColumns=True)
    )
    running_window = Window.partitionBy("movie_id").orderBy("batch_no")
    avg_rating = mean_from_totals(
        F.sum("rating_sum").over(running_window), F.sum("rated").over(running_window)
    )
    running_stats = events.select(
        "movie_id",
        col("batch_no").alias("valid_from"),
        lead(struct("batch_no")).over(running_window).alias("next"),
        last("entry", ignorenulls=True).over(running_window).alias("entry"),
        F.sum("ratings").over(running_window).alias("ratings"),
        avg_rating.alias("avg_rating"),
    ).filter(isnotnull("entry") & (col("ratings") >= min_votes))

    def is_valid_at(batch_no: Column) -> Column:
        has_started = isnull("valid_from") | (col("valid_from") <= batch_no)
        return has_started & (isnull("next") | (batch_no < col("next.batch_no")))

    # Only the top k rows of each validity range can rank in a delivery, so prune before exploding.
    order_by = [desc("avg_rating"), desc("ratings"), "movie_id"]
    deliveries = raw_ratings.select("batch_no").union(raw_movies.select("batch_no"))
    candidates = (
        top_k_per_group(running_stats, ["valid_from", "next"], order_by, limit)
        .withColumn("deliveries", deliveries.agg(collect_set("batch_no")).scalar())
        .withColumn("batch_no", explode(F.filter("deliveries", is_valid_at)))
    )
    return top_k_per_group(candidates, ["batch_no"], order_by, limit).select(
        "batch_no", "place", "movie_id", "entry.title", "ratings", "avg_rating"
    )
