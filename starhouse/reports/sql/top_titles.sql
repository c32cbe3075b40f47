WITH stats AS (
    SELECT title, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM fact_rating JOIN dim_movie USING (movie_id)
    WHERE rating_date >= DATE '1997-01-01'
    GROUP BY title
    HAVING ratings >= 10
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, title)::INT AS place, *
FROM stats
QUALIFY place <= 15
