WITH events AS (
    SELECT DISTINCT user_id, movie_id, rating_ts
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
),
pauses AS (
    SELECT *, rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) AS pause
    FROM events
),
numbered AS (
    SELECT *, sum(if(pause <= 1800, 0, 1)) OVER (PARTITION BY user_id ORDER BY rating_ts) AS number
    FROM pauses
)
SELECT user_id, min(rating_ts) AS start_ts, max(rating_ts) AS end_ts, count(*) AS ratings
FROM numbered
GROUP BY user_id, number
