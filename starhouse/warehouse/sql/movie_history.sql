WITH states AS (
    SELECT * FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies_raw)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, batch_no ORDER BY row_id DESC) = 1
),
versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY movie_id ORDER BY batch_no NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR title IS DISTINCT FROM lag(title) OVER w
         OR genres IS DISTINCT FROM lag(genres) OVER w
)
SELECT movie_id, (row_number() OVER w)::INT AS version_no, title, genres,
       batch_no AS from_batch, lead(batch_no) OVER w AS to_batch, to_batch IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY movie_id ORDER BY batch_no NULLS FIRST)
