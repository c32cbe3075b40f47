WITH stats AS (
    SELECT movie_id, count(*) AS votes, list(rating::DOUBLE ORDER BY rating) AS ascending,
           stddev_pop(rating) AS std_rating,
           count(*) FILTER (rating <= 2) AS low_votes, count(*) FILTER (rating >= 4) AS high_votes
    FROM fact_rating
    WHERE rating BETWEEN 0 AND 5
    GROUP BY movie_id
)
SELECT movie_id, votes, ascending[ceil(votes / 4)::INT] AS p25,
       ascending[ceil(votes / 2)::INT] AS p50, ascending[ceil(3 * votes / 4)::INT] AS p75,
       std_rating, low_votes, high_votes, 2 * least(low_votes, high_votes) / votes AS polarization
FROM stats
WHERE votes >= 10
