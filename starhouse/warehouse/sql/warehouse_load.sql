WITH refused AS (
    SELECT batch_no FROM movies_raw WHERE movie_id IS NULL
    UNION
    SELECT batch_no FROM ratings_raw WHERE user_id IS NULL OR movie_id IS NULL OR rating_ts IS NULL
),
ratings AS (
    SELECT *, DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw ANTI JOIN refused USING (batch_no)
),
movies AS (
    SELECT * FROM movies_raw ANTI JOIN refused USING (batch_no)
)
SELECT 'fact_rating' AS table_name, user_id, movie_id, rating_ts,
       if(isnan(rating), NULL, rating)::FLOAT AS rating, rating_date
FROM (SELECT * FROM fact_rating UNION ALL BY NAME SELECT * FROM ratings)
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id, rating_ts ORDER BY batch_no NULLS FIRST, row_id) = 1
UNION ALL BY NAME
SELECT 'dim_movie' AS table_name, movie_id, title, genres
FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies)
QUALIFY row_number() OVER (
    PARTITION BY movie_id ORDER BY batch_no DESC NULLS LAST, row_id DESC) = 1
UNION ALL BY NAME
SELECT 'dim_user' AS table_name, user_id
FROM (SELECT user_id FROM dim_user UNION SELECT user_id FROM ratings)
