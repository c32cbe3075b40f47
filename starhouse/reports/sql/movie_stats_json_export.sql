SELECT movie_id, title, genres, count(*) AS ratings,
       round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
FROM fact_rating JOIN dim_movie USING (movie_id)
GROUP BY ALL
