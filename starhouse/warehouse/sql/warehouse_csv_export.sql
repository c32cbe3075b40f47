SELECT 'ratings' AS table_name, user_id, movie_id, rating_ts,
       if(isnan(rating), NULL, rating) AS rating
FROM fact_rating
UNION ALL BY NAME
SELECT 'movies' AS table_name, movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres
FROM dim_movie
