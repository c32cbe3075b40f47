WITH refused AS (
    SELECT batch_no FROM movies_raw WHERE movie_id IS NULL OR title IS NULL
    UNION
    SELECT batch_no FROM ratings_raw
    WHERE user_id IS NULL OR movie_id IS NULL OR rating_ts IS NULL
       OR NOT coalesce(rating BETWEEN 0 AND 5, false)
    UNION
    SELECT batch_no FROM ratings_raw
    GROUP BY batch_no, user_id, movie_id, rating_ts
    HAVING count(*) > 1
),
facts AS (
    SELECT user_id, movie_id, rating::FLOAT AS rating, rating_date
    FROM (
        SELECT * FROM fact_rating
        UNION ALL BY NAME
        SELECT *, DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
        FROM ratings_raw ANTI JOIN refused USING (batch_no)
    )
    QUALIFY rating_date >= DATE '1997-01-01' AND row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY batch_no NULLS FIRST, row_id) = 1
),
movies AS (
    SELECT movie_id, title, genres
    FROM (
        SELECT * FROM dim_movie
        UNION ALL BY NAME
        SELECT * FROM movies_raw ANTI JOIN refused USING (batch_no)
    )
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY batch_no DESC NULLS LAST, row_id DESC) = 1
),
days AS (
    SELECT rating_date, count(*)::INT AS ratings_cnt, count(DISTINCT user_id)::INT AS users_active,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
    FROM facts
    GROUP BY rating_date
),
titles AS (
    SELECT title, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM facts JOIN movies USING (movie_id)
    GROUP BY title
    HAVING ratings >= 10
),
by_genre AS (
    SELECT genre, count(if(isnan(rating), NULL, rating)) AS total_ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM facts JOIN movies USING (movie_id),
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
