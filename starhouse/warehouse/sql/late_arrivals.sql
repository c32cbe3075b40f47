WITH first_rows AS (
    SELECT row_id, batch_no, user_id, movie_id, rating_ts,
           if(isnan(rating), NULL, rating)::FLOAT AS rating,
           DATE '1970-01-01' + floor(rating_ts / 86400)::INT AS rating_date
    FROM ratings_raw
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rating_ts ORDER BY batch_no) = 1
),
added AS (
    SELECT * FROM first_rows ANTI JOIN fact_rating USING (user_id, movie_id, rating_ts)
),
marks AS (
    SELECT batch_no, greatest(
               (SELECT max(rating_ts) FROM fact_rating),
               (SELECT max(rating_ts) FROM first_rows r WHERE r.batch_no < d.batch_no)) AS mark
    FROM (SELECT DISTINCT batch_no FROM ratings_raw) d
)
SELECT batch_no, date_trunc('month', rating_date)::DATE AS month_start, count(*) AS new_facts,
       count(*) FILTER (rating_ts < mark) AS late_facts,
       count(DISTINCT rating_date) AS days_touched,
       max(mark - rating_ts) FILTER (rating_ts < mark) AS max_late_seconds
FROM added JOIN marks USING (batch_no)
GROUP BY ALL
