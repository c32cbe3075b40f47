WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM fact_rating WHERE rating BETWEEN 4 AND 5
),
neighbours AS (
    SELECT a.movie_id AS liked_id, b.movie_id, count(*) AS weight
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING weight >= 2
    QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY weight DESC, b.movie_id) <= 10
),
candidates AS (
    SELECT user_id, n.movie_id, sum(weight)::BIGINT AS score, count(*) AS reasons
    FROM likes JOIN neighbours n ON n.liked_id = likes.movie_id
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER w)::INT AS place, movie_id, score, reasons
FROM candidates ANTI JOIN fact_rating USING (user_id, movie_id)
WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, movie_id)
QUALIFY place <= 5
