WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY batch_no, row_id) = 1
),
added AS (
    SELECT * FROM first_rows ANTI JOIN fact_rating USING (user_id, movie_id, rating_ts)
),
facts AS (
    SELECT * FROM fact_rating UNION ALL BY NAME SELECT * FROM added
),
states AS (
    SELECT * FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies_raw)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, batch_no ORDER BY row_id DESC) = 1
),
deliveries AS (
    SELECT batch_no FROM ratings_raw UNION SELECT batch_no FROM movies_raw
),
listed AS (
    SELECT d.batch_no, movie_id, title
    FROM deliveries d JOIN states s ON coalesce(s.batch_no <= d.batch_no, true)
    QUALIFY row_number() OVER (
        PARTITION BY d.batch_no, movie_id ORDER BY s.batch_no DESC NULLS LAST) = 1
),
stats AS (
    SELECT d.batch_no, movie_id, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM deliveries d JOIN facts f ON coalesce(f.batch_no <= d.batch_no, true)
    GROUP BY ALL
    HAVING ratings >= 10
)
SELECT batch_no, row_number() OVER (
           PARTITION BY batch_no ORDER BY avg_rating DESC, ratings DESC, movie_id)::INT AS place,
       movie_id, title, ratings, avg_rating
FROM stats JOIN listed USING (batch_no, movie_id)
QUALIFY place <= 10
