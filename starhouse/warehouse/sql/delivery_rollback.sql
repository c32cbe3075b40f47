WITH worlds(withdrawn) AS (VALUES (false), (true)),
ratings AS (
    SELECT * FROM ratings_raw, worlds
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
      AND NOT (withdrawn AND batch_no = 2)
),
warehouse AS (
    SELECT withdrawn, 'fact_rating' AS table_name, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating
    FROM (SELECT * FROM fact_rating, worlds UNION ALL BY NAME SELECT * FROM ratings)
    QUALIFY row_number() OVER (
        PARTITION BY withdrawn, user_id, movie_id, rating_ts
        ORDER BY batch_no NULLS FIRST, row_id) = 1
    UNION ALL BY NAME
    SELECT withdrawn, 'dim_movie' AS table_name, movie_id, title, genres
    FROM (
        SELECT * FROM dim_movie, worlds
        UNION ALL BY NAME
        SELECT * FROM movies_raw, worlds
        WHERE movie_id IS NOT NULL AND NOT (withdrawn AND batch_no = 2)
    )
    QUALIFY row_number() OVER (
        PARTITION BY withdrawn, movie_id ORDER BY batch_no DESC NULLS LAST, row_id DESC) = 1
    UNION ALL BY NAME
    SELECT withdrawn, 'dim_user' AS table_name, user_id
    FROM (SELECT * FROM dim_user, worlds UNION SELECT user_id, withdrawn FROM ratings)
)
SELECT table_name, user_id, movie_id, rating_ts,
       if(bool_or(withdrawn), 'changed', 'removed') AS outcome,
       any_value(rating) FILTER (withdrawn) AS rating,
       any_value(title) FILTER (withdrawn) AS title,
       any_value(genres) FILTER (withdrawn) AS genres
FROM warehouse
GROUP BY table_name, user_id, movie_id, rating_ts
HAVING count(*) = 1 OR count(DISTINCT (warehouse.rating, warehouse.title, warehouse.genres)) = 2
