WITH records AS (
    SELECT *, 'ratings' AS table_name, ['userId', 'movieId', 'rating', 'timestamp'] AS required
    FROM ratings_csv
    UNION ALL
    SELECT *, 'movies', ['movieId', 'title', 'genres'] FROM movies_csv
),
split AS (
    SELECT table_name, batch_no, required,
           list_transform(
               regexp_extract_all(',' || header_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS names,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM records
    WHERE trim(line_text, ' ') <> ''
),
judged AS (
    SELECT table_name, batch_no, column_name, fields[list_position(names, column_name)] AS field,
           CASE
               WHEN field IS NULL THEN 'absent'
               WHEN field = '' THEN 'empty'
               WHEN field IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                              'n/a', 'nan', 'null') THEN 'word'
               WHEN column_name NOT IN ('title', 'genres')
                    AND NOT regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN 'unreadable'
               ELSE 'present'
           END AS state
    FROM split, unnest(required) AS columns(column_name)
)
SELECT table_name, batch_no, column_name,
       count(*) FILTER (state = 'absent') AS absent_fields,
       count(*) FILTER (state = 'empty') AS empty_fields,
       count(*) FILTER (state = 'word') AS word_fields,
       count(*) FILTER (state = 'unreadable') AS unreadable_fields,
       count(*) FILTER (state = 'present') AS present_fields
FROM judged
GROUP BY table_name, batch_no, column_name
