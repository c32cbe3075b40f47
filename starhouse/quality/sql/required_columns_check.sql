WITH headers AS (
    SELECT table_name, required, batch_no, header_text,
           list_transform(
               regexp_extract_all(',' || header_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS names,
           count(*) FILTER (trim(line_text, ' ') <> '') AS records
    FROM (
        SELECT *, 'ratings' AS table_name, ['userId', 'movieId', 'rating', 'timestamp'] AS required
        FROM ratings_csv
        UNION ALL
        SELECT *, 'movies', ['movieId', 'title', 'genres'] FROM movies_csv
    )
    GROUP BY table_name, required, batch_no, header_text
),
compared AS (
    SELECT *, list_filter(required, lambda n: NOT list_contains(names, n)) AS missing,
           list_filter(names, lambda n: n <> '' AND NOT list_contains(required, n)) AS extra
    FROM headers
)
SELECT table_name, batch_no, header_text,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(extra)), ','), '') AS extra_columns,
       len(missing) = 0 AS passed, records
FROM compared
