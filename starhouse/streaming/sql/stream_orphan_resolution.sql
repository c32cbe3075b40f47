WITH listings AS (
    SELECT movie_id, batch_no AS released_batch, title
    FROM movies_raw
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY batch_no, row_id DESC) = 1
)
SELECT row_id, batch_no, movie_id, if(released_batch IS NULL, 'waiting', 'released') AS status,
       released_batch, title
FROM ratings_raw ANTI JOIN dim_movie USING (movie_id) LEFT JOIN listings USING (movie_id)
WHERE movie_id IS NOT NULL AND coalesce(released_batch > batch_no, true)
