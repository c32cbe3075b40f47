WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', rating_date)::DATE AS month FROM fact_rating
),
cohorts AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size
    FROM active
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, a.month)::INT AS months_since,
       count(*) AS active_users, size AS cohort_users, count(*) / size AS retention,
       count(*) FILTER (a.month > cohort_month AND p.month IS NULL) AS returned_users
FROM active a
JOIN cohorts USING (user_id)
LEFT JOIN active p ON p.user_id = a.user_id AND p.month = a.month - INTERVAL 1 MONTH
GROUP BY cohort_month, a.month, size
