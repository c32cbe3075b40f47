WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id) = 1
)
SELECT rating_date, count(*)::INT AS ratings_cnt, count(DISTINCT user_id)::INT AS users_active,
       round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
FROM first_rows
GROUP BY rating_date
