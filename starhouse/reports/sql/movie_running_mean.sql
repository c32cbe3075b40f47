SELECT movie_id, rating_date, count(*) AS day_votes, (sum(count(*)) OVER w)::BIGINT AS total_votes,
       round((sum(sum(rating)) OVER w / total_votes)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating,
       total_votes >= 10 AS qualified
FROM fact_rating
WHERE rating BETWEEN 0 AND 5
GROUP BY movie_id, rating_date
WINDOW w AS (PARTITION BY movie_id ORDER BY rating_date)
