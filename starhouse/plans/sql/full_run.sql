WITH rating_fields AS (
    SELECT batch_no, line_id, names,
           nullif(fields[list_position(names, 'userId')], '') AS user_id,
           nullif(fields[list_position(names, 'movieId')], '') AS movie_id,
           nullif(fields[list_position(names, 'rating')], '') AS rating,
           nullif(fields[list_position(names, 'timestamp')], '') AS rating_ts
    FROM (
        SELECT batch_no, line_id,
               list_transform(
                   regexp_extract_all(',' || header_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS names,
               list_transform(
                   regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM ratings_csv
        WHERE trim(line_text, ' ') <> ''
    )
),
ratings AS (
    SELECT batch_no, line_id, names, rating::DOUBLE AS rating,
           try_cast(trunc(try_cast(COLUMNS('user_id|movie_id|_ts') AS DECIMAL(38, 18))) AS BIGINT)
    FROM (
        SELECT batch_no, line_id, names,
               nullif(regexp_extract(COLUMNS('^(user_id|movie_id|rating|rating_ts)$'),
                                     '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')
        FROM rating_fields
    )
),
movie_fields AS (
    SELECT batch_no, line_id, names,
           nullif(fields[list_position(names, 'movieId')], '') AS movie_id,
           nullif(fields[list_position(names, 'title')], '') AS title,
           nullif(fields[list_position(names, 'genres')], '') AS genres
    FROM (
        SELECT batch_no, line_id,
               list_transform(
                   regexp_extract_all(',' || header_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS names,
               list_transform(
                   regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM movies_csv
        WHERE trim(line_text, ' ') <> ''
    )
),
movies AS (
    SELECT batch_no, line_id, title, genres,
           nullif(regexp_extract(movie_fields.movie_id, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')
               AS id_text,
           try_cast(trunc(try_cast(id_text AS DECIMAL(38, 18))) AS BIGINT) AS movie_id
    FROM movie_fields
),
bad_headers AS (
    SELECT batch_no FROM ratings_csv
    WHERE NOT string_split(replace(header_text, '"', ''), ',')
              @> ['userId', 'movieId', 'rating', 'timestamp']
    UNION
    SELECT batch_no FROM movies_csv
    WHERE NOT string_split(replace(header_text, '"', ''), ',') @> ['movieId', 'title', 'genres']
),
outcomes AS (
    SELECT batch_no, CASE
        WHEN batch_no IN (SELECT batch_no FROM bad_headers) THEN 'columns'
        WHEN batch_no IN (
            SELECT batch_no FROM ratings WHERE (rating BETWEEN 0 AND 5) IS NOT TRUE
        ) THEN 'rating_range'
        WHEN batch_no IN (
            SELECT batch_no FROM ratings
            WHERE user_id IS NULL OR movie_id IS NULL OR rating_ts IS NULL
        ) THEN 'rating_keys'
        WHEN batch_no IN (
            SELECT batch_no FROM ratings
            GROUP BY batch_no, user_id, movie_id, rating_ts HAVING count(*) > 1
        ) THEN 'rating_duplicates'
        WHEN batch_no IN (
            SELECT batch_no FROM movies WHERE movie_id IS NULL OR title IS NULL
        ) THEN 'movie_fields'
        ELSE 'loaded' END AS outcome
    FROM (SELECT batch_no FROM ratings_csv UNION SELECT batch_no FROM movies_csv)
),
first_rows AS (
    SELECT batch_no, user_id, movie_id, rating_ts, rating::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings JOIN outcomes USING (batch_no)
    WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY batch_no) = 1
),
added AS (
    SELECT * FROM first_rows ANTI JOIN fact_rating USING (user_id, movie_id, rating_ts)
),
entries AS (
    SELECT 'fact' AS kind, * FROM fact_rating
    UNION ALL BY NAME SELECT 'fact' AS kind, * FROM added
    UNION ALL BY NAME SELECT 'user' AS kind, user_id FROM dim_user
    UNION ALL BY NAME SELECT 'user' AS kind, batch_no, user_id FROM first_rows
    UNION ALL BY NAME SELECT 'movie' AS kind, movie_id FROM dim_movie
    UNION ALL BY NAME SELECT 'movie' AS kind, batch_no, movie_id
    FROM movies JOIN outcomes USING (batch_no) WHERE outcome = 'loaded'
)
SELECT o.batch_no, outcome,
       count(DISTINCT movie_id) FILTER (kind = 'movie') AS movies,
       count(DISTINCT user_id) FILTER (kind = 'user') AS users,
       count(*) FILTER (kind = 'fact') AS facts,
       count(DISTINCT rating_date) AS days,
       coalesce(sum(if(isnan(rating), NULL, rating)), 0) AS rating_sum
FROM outcomes o LEFT JOIN entries e ON coalesce(e.batch_no <= o.batch_no, true)
GROUP BY ALL
