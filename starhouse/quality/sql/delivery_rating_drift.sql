WITH delivered AS (
    SELECT batch_no, floor(rating * 2) / 2 AS level FROM ratings_raw WHERE rating BETWEEN 0 AND 5
),
levels AS (
    SELECT range / 2 AS stars FROM range(11)
),
stored AS (
    SELECT stars, avg((floor(rating * 2) / 2 = stars)::INT) AS share
    FROM levels, fact_rating
    WHERE rating BETWEEN 0 AND 5
    GROUP BY stars
),
shares AS (
    SELECT batch_no, stars, count(*) FILTER (level = stars) AS votes, votes / count(*) AS share
    FROM levels, delivered
    GROUP BY batch_no, stars
)
SELECT shares.*, coalesce(stored.share, 0) AS stored_share,
       sum(abs(shares.share - stored_share)) OVER (PARTITION BY batch_no) / 2 AS distance
FROM shares LEFT JOIN stored USING (stars)
