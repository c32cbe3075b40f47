WITH counts AS (
    SELECT 'movie' AS entity, movie_id AS id, count(*) AS n FROM fact_rating GROUP BY movie_id
    UNION ALL
    SELECT 'user', user_id, count(*) FROM fact_rating GROUP BY user_id
),
placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY entity ORDER BY n DESC, id) - 1)
              // count(*) OVER (PARTITION BY entity) + 1 AS tenth
    FROM counts
)
SELECT entity, tenth::INT AS decile, count(*) AS members, sum(n)::BIGINT AS facts,
       min(n) AS min_facts, max(n) AS max_facts,
       sum(sum(n)) OVER (PARTITION BY entity ORDER BY tenth)
       / sum(sum(n)) OVER (PARTITION BY entity) AS cumulative_share
FROM placed
GROUP BY entity, tenth
