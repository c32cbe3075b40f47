WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
days AS (
    SELECT movie_id, rating_date, count(*) AS votes, count(DISTINCT user_id) AS users,
           round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM votes
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT d.movie_id, d.rating_date, d.votes, users, count(rating) AS prior_votes, avg_rating,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS prior_avg_rating
FROM days d
LEFT JOIN votes p ON p.movie_id = d.movie_id
                 AND p.rating_date BETWEEN d.rating_date - 28 AND d.rating_date - 1
GROUP BY ALL
HAVING 28 * d.votes >= 5 * prior_votes
