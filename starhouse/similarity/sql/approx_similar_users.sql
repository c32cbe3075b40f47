WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM fact_rating)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, count(*) AS common_movies,
       common_movies / (a.size + b.size - common_movies) AS jaccard
FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
