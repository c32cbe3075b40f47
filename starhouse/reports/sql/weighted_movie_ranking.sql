WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
overall AS (
    SELECT avg(rating) AS mean FROM votes SEMI JOIN dim_movie USING (movie_id)
),
scores AS (
    SELECT movie_id, title, count(rating) AS votes,
           round(((coalesce(sum(rating), 0) + 10 * mean) / (count(rating) + 10))::DECIMAL(38, 12),
                 4)::DOUBLE AS score
    FROM dim_movie LEFT JOIN votes USING (movie_id), overall
    WHERE mean IS NOT NULL
    GROUP BY movie_id, title, mean
)
SELECT *, row_number() OVER (ORDER BY score DESC, votes DESC, movie_id) AS place FROM scores
