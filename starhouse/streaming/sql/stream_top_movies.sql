WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id) = 1
),
stats AS (
    SELECT movie_id, title, genres, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM first_rows JOIN dim_movie USING (movie_id)
    GROUP BY ALL
    HAVING ratings >= 10
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, movie_id)::INT AS place, *
FROM stats
QUALIFY place <= 10
