WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre)
    WHERE genre <> ''
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM movie_genres
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT movie_id) AS movies,
       movies * (SELECT count(DISTINCT movie_id) FROM movie_genres) / (a.size * b.size) AS lift,
       count(rating) AS votes, round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
FROM sized a JOIN sized b USING (movie_id) LEFT JOIN votes USING (movie_id)
WHERE a.genre < b.genre
GROUP BY a.genre, b.genre, a.size, b.size
