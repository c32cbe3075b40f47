WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM fact_rating WHERE rating BETWEEN 4 AND 5
),
givens AS (
    SELECT *, count(*) OVER (PARTITION BY a, b) AS given_users
    FROM (
        SELECT user_id, movie_id AS a, NULL::BIGINT AS b FROM likes
        UNION ALL
        SELECT user_id, x.movie_id, y.movie_id
        FROM likes x JOIN likes y USING (user_id)
        WHERE x.movie_id < y.movie_id
    )
    QUALIFY given_users >= 10
),
liked AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes
)
SELECT a AS if_movie_id_a, b AS if_movie_id_b, movie_id AS then_movie_id, count(*) AS users,
       users / given_users AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM likes) / fans AS lift
FROM givens JOIN liked USING (user_id)
WHERE movie_id <> a AND movie_id IS DISTINCT FROM b
GROUP BY a, b, movie_id, given_users, fans
HAVING users >= 10 AND confidence >= 0.5
