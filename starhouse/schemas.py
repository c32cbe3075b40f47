"""Schemas and keys for the warehouse tables, and column mappings for their source files."""

FACT_RATING_SCHEMA = (
    "user_id bigint, movie_id bigint, rating float, rating_ts bigint, rating_date date"
)
DIM_MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
DIM_USER_SCHEMA = "user_id bigint"
DAILY_METRICS_SCHEMA = (
    "rating_date date, ratings_cnt bigint, users_active bigint, avg_rating double"
)

# A user may rate a movie many times, but at most once per second.
FACT_KEY = ["user_id", "movie_id", "rating_ts"]

# Headers of the two canonical CSV files, in file order, mapped to warehouse column names.
RATINGS_HEADER = {
    "userId": "user_id",
    "movieId": "movie_id",
    "rating": "rating",
    "timestamp": "rating_ts",
}
MOVIES_HEADER = {"movieId": "movie_id", "title": "title", "genres": "genres"}
