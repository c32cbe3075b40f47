WITH pauses AS (
    SELECT *, rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) AS pause
    FROM fact_rating
),
numbered AS (
    SELECT *, sum(if(pause <= 1800, 0, 1)) OVER (PARTITION BY user_id ORDER BY rating_ts) AS number
    FROM pauses
)
SELECT user_id, number::INT AS session_no, min(rating_ts) AS start_ts, max(rating_ts) AS end_ts,
       count(*) AS facts, count(DISTINCT movie_id) AS movies,
       round(avg(if(rating BETWEEN 0 AND 5, rating, NULL))::DECIMAL(38, 12), 2)::DOUBLE
           AS avg_rating
FROM numbered
GROUP BY ALL
