WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
dated AS (
    SELECT try_cast(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INT) AS release_year,
           movie_id, user_id, rating, count(rating) OVER (PARTITION BY movie_id) AS movie_votes
    FROM dim_movie LEFT JOIN votes USING (movie_id)
)
SELECT release_year, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) FILTER (movie_votes > 0) AS rated_movies,
       count(rating) AS votes, count(DISTINCT user_id) AS users,
       round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating,
       first(movie_id ORDER BY movie_votes DESC, movie_id) FILTER (movie_votes > 0) AS top_movie_id
FROM dated
GROUP BY release_year
