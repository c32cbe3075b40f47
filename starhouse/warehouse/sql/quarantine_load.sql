SELECT row_id, batch_no, CASE
    WHEN user_id IS NULL OR movie_id IS NULL OR rating_ts IS NULL THEN 'missing_key'
    WHEN (r.rating BETWEEN 0 AND 5) IS NOT TRUE THEN 'bad_rating'
    WHEN rating_date IS NOT NULL THEN 'already_stored'
    WHEN row_id > min(row_id) FILTER (r.rating BETWEEN 0 AND 5)
                  OVER (PARTITION BY user_id, movie_id, rating_ts) THEN 'duplicate'
    ELSE 'inserted' END AS outcome
FROM ratings_raw r LEFT JOIN fact_rating USING (user_id, movie_id, rating_ts)
