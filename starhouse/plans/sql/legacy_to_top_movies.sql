WITH rating_lines AS (
    SELECT line_id,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(hex(line_bytes), '..'),
               lambda pair: chr(('0x' || pair)::INT)), ''), '') AS line,
           string_split(line, chr(9)) AS fields
    FROM legacy_ratings
),
ratings AS (
    SELECT line_id, len(numbers) AS width,
           try_cast(trunc(try_cast(numbers[1] AS DECIMAL(38, 18))) AS BIGINT) AS user_id,
           try_cast(trunc(try_cast(numbers[2] AS DECIMAL(38, 18))) AS BIGINT) AS movie_id,
           numbers[3]::DOUBLE AS rating,
           try_cast(trunc(try_cast(numbers[4] AS DECIMAL(38, 18))) AS BIGINT) AS rating_ts
    FROM (
        SELECT line_id, list_transform(fields, lambda f:
                   nullif(regexp_extract(f, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')) AS numbers
        FROM rating_lines
        WHERE trim(line, ' ') <> ''
    )
),
genre_lines AS (
    SELECT line_id,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(hex(line_bytes), '..'),
               lambda pair: chr(('0x' || pair)::INT)), ''), '') AS line,
           string_split(line, '|') AS fields
    FROM legacy_genres
),
item_lines AS (
    SELECT line_id,
           coalesce(array_to_string(list_transform(
               regexp_extract_all(hex(line_bytes), '..'),
               lambda pair: chr(('0x' || pair)::INT)), ''), '') AS line,
           string_split(line, '|') AS fields
    FROM legacy_items
),
vocabulary AS (
    SELECT coalesce(list(trim(fields[1], ' ') ORDER BY line_id), []) AS names
    FROM genre_lines
    WHERE len(fields) > 1 AND trim(fields[1], ' ') <> ''
),
items AS (
    SELECT line_id, names, nullif(fields[2], '') AS title, list_transform(fields, lambda f:
               nullif(regexp_extract(f, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '')) AS numbers
    FROM item_lines, vocabulary
    WHERE len(fields) >= 5 + len(names)
),
movies AS (
    SELECT line_id, title,
           try_cast(trunc(try_cast(numbers[1] AS DECIMAL(38, 18))) AS BIGINT) AS movie_id,
           list_filter(names, lambda name, i: numbers[i - len(names) - 1]::DOUBLE = 1) AS flagged,
           if(len(flagged) = 0, '(no genres listed)', array_to_string(flagged, '|')) AS genres
    FROM items
),
facts AS (
    SELECT * FROM ratings
    WHERE width = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, rating_ts ORDER BY line_id) = 1
),
listed AS (
    SELECT * FROM movies
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1
),
stats AS (
    SELECT movie_id, title, genres, count(*) AS ratings,
           round(avg(if(isnan(rating), NULL, rating))::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
    FROM facts JOIN listed USING (movie_id)
    GROUP BY ALL
    HAVING ratings >= 10
)
SELECT row_number() OVER (ORDER BY avg_rating DESC, ratings DESC, movie_id)::INT AS place, *
FROM stats
QUALIFY place <= 10
