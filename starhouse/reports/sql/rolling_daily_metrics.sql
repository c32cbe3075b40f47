WITH calendar AS (
    SELECT unnest(generate_series(min(rating_date), max(rating_date), INTERVAL 1 DAY))::DATE AS day
    FROM fact_rating
),
in_window AS (
    SELECT rating_date + age::INT AS day, age, user_id, rating
    FROM fact_rating, range(30) AS ages(age)
)
SELECT day AS rating_date,
       count(*) FILTER (age = 0) AS ratings_cnt,
       count(DISTINCT user_id) FILTER (age = 0) AS users_active,
       count(*) FILTER (age < 7) AS ratings_7d,
       count(DISTINCT user_id) FILTER (age < 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       round((avg(rating) FILTER (age < 7 AND rating BETWEEN 0 AND 5))::DECIMAL(38, 12),
             3)::DOUBLE AS avg_rating_7d
FROM calendar LEFT JOIN in_window USING (day)
GROUP BY day
