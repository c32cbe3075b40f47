WITH stats AS (
    SELECT date_trunc('month', rating_date)::DATE AS month_start, movie_id, title,
           count(*) AS votes, round(avg(rating)::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM fact_rating JOIN dim_movie USING (movie_id)
    WHERE rating BETWEEN 0 AND 5
    GROUP BY ALL
),
places AS (
    SELECT *, row_number() OVER (
               PARTITION BY month_start ORDER BY votes DESC, avg_rating DESC, movie_id) AS place
    FROM stats
)
SELECT c.month_start, c.place::INT AS place, c.movie_id, c.title, c.votes, c.avg_rating,
       p.place AS previous_place
FROM places c
LEFT JOIN places p ON p.movie_id = c.movie_id AND p.month_start = c.month_start - INTERVAL 1 MONTH
WHERE c.place <= 10
