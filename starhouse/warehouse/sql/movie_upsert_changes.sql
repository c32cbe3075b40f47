WITH delivered AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS copies
    FROM movies_raw
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY row_id DESC) = 1
)
SELECT coalesce(d.movie_id, m.movie_id) AS movie_id,
       if(d.movie_id IS NULL, m.title, d.title) AS title,
       if(d.movie_id IS NULL, m.genres, d.genres) AS genres,
       m.title AS old_title, m.genres AS old_genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN d.movie_id IS NULL THEN 'untouched'
            WHEN d.title IS DISTINCT FROM m.title THEN 'updated'
            WHEN d.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       coalesce(copies, 0) AS delivered_rows
FROM dim_movie m FULL JOIN delivered d ON d.movie_id = m.movie_id
