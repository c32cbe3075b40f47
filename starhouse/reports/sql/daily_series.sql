SELECT rating_date, count(*)::INT AS ratings_cnt, count(DISTINCT user_id)::INT AS users_active,
       round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
FROM fact_rating
WHERE rating_date >= DATE '1997-01-01'
GROUP BY rating_date
ORDER BY rating_date
