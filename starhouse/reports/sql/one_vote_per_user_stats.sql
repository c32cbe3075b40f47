WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rating_ts DESC) AS back
    FROM fact_rating
    WHERE rating BETWEEN 0 AND 5
)
SELECT movie_id, count(*) AS votes, round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating,
       count(DISTINCT user_id) AS voters,
       round(avg(if(back = 1, rating, NULL))::DECIMAL(38, 12), 2)::DOUBLE AS latest_avg_rating,
       count(*) FILTER (back = 2) AS repeat_voters, max(back) AS max_votes_by_user
FROM numbered
GROUP BY movie_id
