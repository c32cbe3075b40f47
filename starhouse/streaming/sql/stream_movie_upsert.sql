SELECT movie_id, title, genres, row_id AS last_row_id
FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies_raw)
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id DESC NULLS LAST) = 1
