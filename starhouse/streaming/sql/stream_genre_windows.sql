WITH votes AS (
    SELECT movie_id, rating, DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS day
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
      AND rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY row_id) = 1
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre)
    WHERE genre <> ''
)
SELECT day - age::INT AS window_start, genre, count(*) AS votes, avg(rating) AS avg_rating
FROM votes JOIN movie_genres USING (movie_id), range(7) AS ages(age)
GROUP BY ALL
