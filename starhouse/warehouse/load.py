"""Merge raw ratings and movies into the warehouse.

Parquet has no multi-table transactions. Instead, all validation runs before the first write,
dimensions are written before facts, and every step is idempotent. A load interrupted at any point
can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from starhouse.concurrency import run_concurrently
from starhouse.errors import NullKeysError
from starhouse.functions.dates import epoch_to_date
from starhouse.functions.ratings import rating_nan_to_null
from starhouse.operators.merge import get_rows_to_insert, upsert
from starhouse.schemas import FACT_KEY, MOVIES_HEADER, RATINGS_HEADER
from starhouse.scratch import materialize
from starhouse.sources.raw import require_columns
from starhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

ROW_ORDER = ("row_id",)
DELIVERY_ORDER = ("batch_no", "row_id")


@dataclass(frozen=True)
class LoadResult:
    """Counts of inserted users and facts, and the batch numbers of rejected deliveries."""

    users: int
    facts: int
    refused: tuple[int, ...] = ()


def has_null_key() -> Column:
    """Return whether a raw rating has a null user ID, movie ID or timestamp."""
    return isnull("user_id") | isnull("movie_id") | isnull("rating_ts")


def to_facts(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert raw ratings to fact rows plus ``extra_columns``, dropping rows with null keys."""
    return ratings.filter(~has_null_key()).select(
        "user_id",
        "movie_id",
        rating_nan_to_null().cast("float").alias("rating"),
        "rating_ts",
        epoch_to_date().alias("rating_date"),
        *extra_columns,
    )


def upsert_movies(
    warehouse: Warehouse, movies: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> None:
    """Upsert the latest row for each movie, skipping rows with a null ID."""
    batch = movies.dropna(subset="movie_id")
    warehouse.movies.replace(
        upsert(warehouse.movies.read(), batch, ["movie_id"], order_by)
    )


def load_dimensions(
    warehouse: Warehouse,
    ratings: DataFrame,
    movies: DataFrame,
    order_by: Sequence[str] = ROW_ORDER,
) -> int:
    """Upsert movies and insert new users (load step 1). Return the number of users inserted."""
    _, num_users = run_concurrently(
        warehouse.spark,
        lambda: upsert_movies(warehouse, movies, order_by),
        lambda: warehouse.users.insert(to_facts(ratings)),
    )
    return num_users


def load_facts(
    warehouse: Warehouse, ratings: DataFrame, order_by: Sequence[str] = ROW_ORDER
) -> int:
    """Insert ratings with new keys (load step 2). Return the number of facts inserted."""
    return warehouse.facts.insert(to_facts(ratings, *order_by), order_by)


def append_by_delivery(warehouse: Warehouse, ratings: DataFrame) -> None:
    """Insert ratings like ``load_facts``, but commit each delivery separately, in order.

    Existing keys are looked up once for all deliveries.
    """
    batch = to_facts(ratings, *DELIVERY_ORDER)
    new_facts = materialize(
        get_rows_to_insert(
            warehouse.facts.rows_near(batch), batch, FACT_KEY, DELIVERY_ORDER
        )
    )
    for (batch_no,) in sorted(new_facts.select("batch_no").distinct().collect()):
        num_facts = warehouse.facts.append(
            new_facts.filter(col("batch_no") == batch_no)
        )
        logger.info("delivery %d added %d facts", batch_no, num_facts)


def load_rows(
    warehouse: Warehouse,
    ratings: DataFrame,
    movies: DataFrame,
    order_by: Sequence[str] = ROW_ORDER,
) -> LoadResult:
    """Load ratings and movies, skipping rows with null keys.

    Movies are deduplicated to the latest row. Ratings keep the stored fact if there is one, and
    otherwise the first row. Ratings are not range-checked, and those of unknown movies are also
    loaded. Nothing is deleted.
    """
    _require_raw_columns(ratings, movies, order_by)
    warehouse.create()
    num_users = load_dimensions(warehouse, ratings, movies, order_by)
    num_facts = load_facts(warehouse, ratings, order_by)
    logger.info("added %d users and %d facts", num_users, num_facts)
    return LoadResult(num_users, num_facts)


def load_delivery(
    warehouse: Warehouse, ratings: DataFrame, movies: DataFrame
) -> LoadResult:
    """Load one delivery. Raise ``NullKeysError`` before writing anything if any key is null."""
    _require_raw_columns(ratings, movies, ROW_ORDER)
    null_key_count = _rows_with_null_keys(ratings, movies).count()
    if null_key_count:
        raise NullKeysError(null_key_count)
    return load_rows(warehouse, ratings, movies)


def load_deliveries(
    warehouse: Warehouse, ratings: DataFrame, movies: DataFrame
) -> LoadResult:
    """Load multiple deliveries in one pass, with the same result as loading them sequentially.

    A delivery (``batch_no``) with a null key in either table is rejected entirely.
    """
    _require_raw_columns(ratings, movies, DELIVERY_ORDER)
    null_key_batches = (
        _rows_with_null_keys(ratings, movies, "batch_no").distinct().collect()
    )
    rejected_batches = sorted(row.batch_no for row in null_key_batches)
    if rejected_batches:
        logger.warning("refused deliveries with missing keys: %s", rejected_batches)
    is_accepted = ~col("batch_no").isin(rejected_batches)
    result = load_rows(
        warehouse,
        ratings.filter(is_accepted),
        movies.filter(is_accepted),
        DELIVERY_ORDER,
    )
    return replace(result, refused=tuple(rejected_batches))


def _require_raw_columns(
    ratings: DataFrame, movies: DataFrame, order_by: Sequence[str]
) -> None:
    require_columns(ratings, [*RATINGS_HEADER.values(), *order_by], "ratings_raw")
    require_columns(movies, [*MOVIES_HEADER.values(), *order_by], "movies_raw")


def _rows_with_null_keys(
    ratings: DataFrame, movies: DataFrame, *columns: str
) -> DataFrame:
    null_key_movies = movies.filter(isnull("movie_id")).select(*columns)
    return ratings.filter(has_null_key()).select(*columns).union(null_key_movies)
