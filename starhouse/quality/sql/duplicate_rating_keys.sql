SELECT batch_no, user_id, movie_id, rating_ts, count(*) AS copies, min(row_id) AS first_row_id,
       first(if(isnan(rating), NULL, rating) ORDER BY row_id) AS first_rating,
       last(if(isnan(rating), NULL, rating) ORDER BY row_id) AS last_rating,
       count(DISTINCT coalesce(rating, 'NaN')) > 1 AS conflicting
FROM ratings_raw
GROUP BY ALL
HAVING copies > 1
