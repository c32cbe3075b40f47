WITH runs AS (
    SELECT user_id, count(DISTINCT rating_date) AS days
    FROM (
        SELECT *, rating_date - dense_rank() OVER w::INT AS run
        FROM fact_rating
        WINDOW w AS (PARTITION BY user_id ORDER BY rating_date)
    )
    GROUP BY user_id, run
),
streaks AS (
    SELECT user_id, max(days) AS longest FROM runs GROUP BY user_id
)
SELECT user_id, count(movie_id) AS facts, count(DISTINCT movie_id) AS movies,
       count(DISTINCT rating_date) AS active_days,
       min(rating_date) AS first_date, max(rating_date) AS last_date,
       last(movie_id ORDER BY rating_ts, movie_id) AS last_movie_id,
       round(avg(if(rating BETWEEN 0 AND 5, rating, NULL))::DECIMAL(38, 12), 2)::DOUBLE
           AS avg_rating,
       coalesce(max(longest), 0) AS longest_streak
FROM (fact_rating JOIN streaks USING (user_id)) FULL JOIN dim_user USING (user_id)
GROUP BY user_id
