WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
pairs AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b,
           count(DISTINCT movie_id) AS matched_movies
    FROM votes a JOIN votes b USING (movie_id, rating)
    WHERE a.user_id < b.user_id AND abs(a.rating_ts - b.rating_ts) <= 900
    GROUP BY ALL
    HAVING matched_movies >= 5
),
voted AS (
    SELECT user_id, count(DISTINCT movie_id) AS movies FROM votes GROUP BY user_id
)
SELECT pairs.*, a.movies AS movies_a, b.movies AS movies_b
FROM pairs JOIN voted a ON a.user_id = user_id_a JOIN voted b ON b.user_id = user_id_b
