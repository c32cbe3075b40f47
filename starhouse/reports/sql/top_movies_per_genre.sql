WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre)
    WHERE genre <> ''
),
stats AS (
    SELECT genre, movie_id, title, count(*) AS votes,
           round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM votes JOIN movie_genres USING (movie_id) JOIN dim_movie USING (movie_id)
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT genre, row_number() OVER (
           PARTITION BY genre ORDER BY avg_rating DESC, votes DESC, movie_id)::INT AS place,
       movie_id, title, votes, avg_rating
FROM stats
QUALIFY place <= 10
