WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id) = 1
),
last_rows AS (
    SELECT user_id, movie_id, rating_ts, row_id, if(isnan(rating), NULL, rating)::FLOAT AS rating
    FROM ratings_raw
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id DESC) = 1
)
SELECT user_id, movie_id, rating_ts,
       if(s.rating_date IS NULL, f.rating, if(isnan(s.rating), NULL, s.rating)) AS kept_rating,
       if(s.rating_date IS NULL, 'delivered', 'stored') AS kept_from,
       l.rating AS latest_rating, l.row_id AS latest_row_id
FROM first_rows f
JOIN last_rows l USING (user_id, movie_id, rating_ts)
LEFT JOIN fact_rating s USING (user_id, movie_id, rating_ts)
WHERE kept_rating IS DISTINCT FROM latest_rating
