WITH rated AS (
    SELECT * FROM dim_movie LEFT JOIN fact_rating USING (movie_id)
),
pools AS (
    SELECT title, count(DISTINCT movie_id) AS movies, count(user_id) AS title_ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE
               AS title_avg_rating
    FROM rated
    GROUP BY title
    HAVING movies > 1
)
SELECT movie_id, title, movies, count(user_id) AS ratings,
       round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating,
       title_ratings, title_avg_rating
FROM rated JOIN pools USING (title)
GROUP BY ALL
