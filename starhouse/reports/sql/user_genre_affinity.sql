WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre)
    WHERE genre <> ''
),
spread AS (
    SELECT * FROM votes JOIN movie_genres USING (movie_id) WHERE genre <> '(no genres listed)'
),
totals AS (
    SELECT user_id, count(DISTINCT (movie_id, rating_ts)) AS total FROM spread GROUP BY user_id
),
stats AS (
    SELECT user_id, genre, count(*) AS votes,
           round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM spread
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY votes DESC, avg_rating DESC, genre)::INT AS place,
       genre, votes, avg_rating, votes / total AS vote_share
FROM stats JOIN totals USING (user_id)
QUALIFY place <= 3
