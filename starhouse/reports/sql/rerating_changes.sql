WITH steps AS (
    SELECT user_id, floor(lag(rating::DOUBLE) OVER w * 2) / 2 AS from_stars,
           floor(rating::DOUBLE * 2) / 2 AS to_stars, rating_ts - lag(rating_ts) OVER w AS gap
    FROM fact_rating
    WHERE rating BETWEEN 0 AND 5
    WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY rating_ts)
)
SELECT from_stars, to_stars, count(*) AS changes, count(DISTINCT user_id) AS users,
       avg(gap) / 86400 AS avg_gap_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_stars) AS share
FROM steps
WHERE gap IS NOT NULL
GROUP BY from_stars, to_stars
