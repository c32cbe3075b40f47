WITH faults AS (
    SELECT batch_no, 'rating_range' AS check_name FROM ratings_raw
    WHERE (rating BETWEEN 0 AND 5) IS NOT TRUE
    UNION ALL SELECT batch_no, 'rating_user_id' FROM ratings_raw WHERE user_id IS NULL
    UNION ALL SELECT batch_no, 'rating_movie_id' FROM ratings_raw WHERE movie_id IS NULL
    UNION ALL SELECT batch_no, 'rating_ts' FROM ratings_raw WHERE rating_ts IS NULL
    UNION ALL SELECT batch_no, 'movie_id' FROM movies_raw WHERE movie_id IS NULL
    UNION ALL SELECT batch_no, 'movie_title' FROM movies_raw WHERE title IS NULL
    UNION ALL SELECT batch_no, 'rating_duplicates' FROM ratings_raw
    QUALIFY row_number() OVER (PARTITION BY batch_no, user_id, movie_id, rating_ts) > 1
),
checks AS (
    SELECT batch_no, unnest(['rating_range', 'rating_user_id', 'rating_movie_id', 'rating_ts',
                             'rating_duplicates', 'movie_id', 'movie_title']) AS check_name
    FROM (SELECT batch_no FROM ratings_raw UNION SELECT batch_no FROM movies_raw)
)
SELECT batch_no, check_name, count(faults.batch_no) AS violations, violations = 0 AS passed,
       batch_no NOT IN (SELECT batch_no FROM faults) AS delivery_passed
FROM checks LEFT JOIN faults USING (batch_no, check_name)
GROUP BY batch_no, check_name
