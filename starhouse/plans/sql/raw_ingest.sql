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
)
SELECT 'ratings' AS table_name, batch_no, user_id, movie_id, rating, rating_ts FROM ratings
UNION ALL BY NAME
SELECT 'movies' AS table_name, batch_no, movie_id, title, genres FROM movies
