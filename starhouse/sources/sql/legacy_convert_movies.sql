WITH genre_lines AS (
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
)
SELECT movie_id, title, genres FROM movies
