WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT row_no, is_item, id, len(words) AS n_words,
           unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM placed
),
windows AS (
    SELECT DISTINCT id::TEXT AS item_id, next_words AS phrase, len(next_words) AS size
    FROM ahead
    WHERE is_item AND len(next_words) = least(n_words, 13)
),
hits AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS place
    FROM (
        SELECT row_no, place, size, next_words[:size] AS phrase
        FROM ahead, (SELECT DISTINCT size FROM windows)
        WHERE NOT is_item
    )
    JOIN windows USING (phrase, size)
),
totals AS (
    SELECT row_no, count(DISTINCT place) AS hit_words, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
WHERE NOT is_item
