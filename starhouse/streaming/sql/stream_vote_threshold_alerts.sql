WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id) = 1
),
added AS (
    SELECT * FROM first_rows ANTI JOIN fact_rating USING (user_id, movie_id, rating_ts)
),
stored AS (
    SELECT movie_id, count(*) AS facts FROM fact_rating GROUP BY movie_id
)
SELECT movie_id, coalesce(facts, 0) AS stored_facts, row_id, batch_no, user_id, rating_ts
FROM added LEFT JOIN stored USING (movie_id)
QUALIFY stored_facts + row_number() OVER (PARTITION BY movie_id ORDER BY row_id) = 10
