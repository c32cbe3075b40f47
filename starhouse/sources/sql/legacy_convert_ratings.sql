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
)
SELECT user_id, movie_id, rating, rating_ts FROM ratings WHERE width <= 4
