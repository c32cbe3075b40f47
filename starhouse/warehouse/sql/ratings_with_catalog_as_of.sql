WITH states AS (
    SELECT * FROM (SELECT * FROM dim_movie UNION ALL BY NAME SELECT * FROM movies_raw)
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id, batch_no ORDER BY row_id DESC) = 1
)
SELECT r.row_id, r.batch_no, r.movie_id,
       CASE WHEN s.movie_id IS NULL THEN 'unknown'
            WHEN s.batch_no IS NULL THEN 'stored'
            ELSE 'delivered' END AS origin,
       s.batch_no AS catalog_batch, title, genres
FROM ratings_raw r
LEFT JOIN states s ON s.movie_id = r.movie_id AND coalesce(s.batch_no, -2147483648) <= r.batch_no
WHERE r.movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY s.batch_no DESC NULLS LAST) = 1
