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
facts AS (
    SELECT * FROM fact_rating UNION ALL BY NAME SELECT * FROM added
),
listed AS (
    SELECT * FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies_raw)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id DESC NULLS LAST) = 1
),
users AS (
    SELECT user_id FROM dim_user UNION SELECT user_id FROM first_rows
)
SELECT movie_id, title, genres, count(rating_ts) AS facts,
       count(DISTINCT users.user_id) AS known_users,
       coalesce(sum(if(isnan(rating), NULL, rating)), 0) AS rating_sum
FROM listed FULL JOIN facts USING (movie_id) LEFT JOIN users ON users.user_id = facts.user_id
GROUP BY ALL
