WITH aged AS (
    SELECT *, max(rating_date) OVER () - rating_date AS age FROM fact_rating
),
stats AS (
    SELECT movie_id, title,
           count(DISTINCT user_id) FILTER (age < 30) AS recent_users,
           count(DISTINCT user_id) FILTER (age BETWEEN 30 AND 59) AS earlier_users,
           (recent_users + 10) / (earlier_users + 10) AS growth
    FROM aged JOIN dim_movie USING (movie_id)
    GROUP BY movie_id, title
    HAVING recent_users > 0
)
SELECT row_number() OVER (ORDER BY growth DESC, recent_users DESC, movie_id)::INT AS place, *
FROM stats
QUALIFY place <= 50
