WITH days AS (
    SELECT rating_date, count(*)::INT AS ratings_cnt, count(DISTINCT user_id)::INT AS users_active,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
    FROM fact_rating
    GROUP BY rating_date
),
titles AS (
    SELECT title, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM fact_rating JOIN dim_movie USING (movie_id)
    GROUP BY title
    HAVING ratings >= 10
),
by_genre AS (
    SELECT genre, count(if(isnan(rating), NULL, rating)) AS total_ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM fact_rating JOIN dim_movie USING (movie_id),
         unnest(string_split(nullif(genres, ''), '|')) AS pieces(genre)
    GROUP BY genre
    HAVING total_ratings >= 10
)
SELECT 'trend' AS section, row_number() OVER (ORDER BY rating_date)::INT AS place,
       rating_date::TEXT AS label, ratings_cnt::BIGINT AS ratings,
       users_active::BIGINT AS users_active, avg_rating
FROM days
UNION ALL
SELECT 'latest', row_number() OVER (ORDER BY rating_date)::INT,
       rating_date::TEXT, ratings_cnt, users_active, avg_rating
FROM (SELECT * FROM days ORDER BY rating_date DESC LIMIT 20)
UNION ALL
SELECT 'titles', row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, title)::INT AS place,
       title, ratings, NULL, avg_rating
FROM titles
QUALIFY place <= 15
UNION ALL
SELECT 'genres',
       row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, genre)::INT AS place,
       genre, total_ratings, NULL, avg_rating
FROM by_genre
QUALIFY place <= 10
