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
)
SELECT batch_no, CASE
           WHEN NOT names @> ['userId', 'movieId', 'rating', 'timestamp'] THEN 'bad_header'
           WHEN user_id IS NULL OR movie_id IS NULL OR rating_ts IS NULL THEN 'missing_key'
           WHEN rating BETWEEN 0 AND 5 THEN 'accepted'
           ELSE 'bad_rating' END AS status,
       count(*) AS records, if(status = 'accepted', sum(rating), NULL) AS rating_sum
FROM ratings
GROUP BY batch_no, status
