WITH cells AS (
    SELECT 'ratings_raw' AS table_name, batch_no, 'user_id' AS column_name,
           user_id::TEXT AS cell, user_id::DOUBLE AS size
    FROM ratings_raw
    UNION ALL SELECT 'ratings_raw', batch_no, 'movie_id', movie_id::TEXT, movie_id FROM ratings_raw
    UNION ALL
    SELECT 'ratings_raw', batch_no, 'rating_ts', rating_ts::TEXT, rating_ts FROM ratings_raw
    UNION ALL
    SELECT 'ratings_raw', batch_no, 'rating', if(isnan(rating), NULL, rating + 0)::TEXT,
           if(isnan(rating), NULL, rating)
    FROM ratings_raw
    UNION ALL SELECT 'movies_raw', batch_no, 'movie_id', movie_id::TEXT, movie_id FROM movies_raw
    UNION ALL SELECT 'movies_raw', batch_no, 'title', title, length(title) FROM movies_raw
    UNION ALL SELECT 'movies_raw', batch_no, 'genres', genres, length(genres) FROM movies_raw
)
SELECT table_name, batch_no, column_name, count(*) AS row_count,
       count(*) - count(cell) AS missing, count(DISTINCT cell) AS distinct_values,
       min(size) AS min_value, max(size) AS max_value
FROM cells
GROUP BY ALL
