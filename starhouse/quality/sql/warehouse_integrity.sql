SELECT 'orphan_movie' AS finding, movie_id AS entity_id, count(*) AS facts
FROM fact_rating ANTI JOIN dim_movie USING (movie_id) GROUP BY movie_id
UNION ALL
SELECT 'unrated_movie', movie_id, 0 FROM dim_movie ANTI JOIN fact_rating USING (movie_id)
UNION ALL
SELECT 'untitled_movie', movie_id, count(user_id)
FROM dim_movie LEFT JOIN fact_rating USING (movie_id) WHERE title IS NULL GROUP BY movie_id
UNION ALL
SELECT 'invalid_rating', movie_id, count(*)
FROM fact_rating WHERE (rating BETWEEN 0 AND 5) IS NOT TRUE GROUP BY movie_id
UNION ALL
SELECT 'wrong_date', movie_id, count(*) FROM fact_rating
WHERE rating_date <> DATE '1970-01-01' + floor(rating_ts / 86400)::INT GROUP BY movie_id
UNION ALL
SELECT 'orphan_user', user_id, count(*)
FROM fact_rating ANTI JOIN dim_user USING (user_id) GROUP BY user_id
UNION ALL
SELECT 'idle_user', user_id, 0 FROM dim_user ANTI JOIN fact_rating USING (user_id)
