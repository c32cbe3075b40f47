WITH stats AS (
    SELECT genre, count(if(isnan(rating), NULL, rating)) AS total_ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM fact_rating JOIN dim_movie USING (movie_id),
         unnest(string_split(nullif(genres, ''), '|')) AS pieces(genre)
    GROUP BY genre
    HAVING total_ratings >= 10
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, genre)::INT AS place, *
FROM stats
QUALIFY place <= 10
