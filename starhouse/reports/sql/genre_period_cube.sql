WITH votes AS (
    SELECT * FROM fact_rating WHERE rating BETWEEN 0 AND 5
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre
    FROM dim_movie, unnest(string_split(genres, '|')) AS pieces(genre)
    WHERE genre <> ''
),
spread AS (
    SELECT *, unnest([strftime(rating_date, '%Y-%m'), strftime(rating_date, '%Y'), 'all']) AS label
    FROM (
        SELECT * FROM votes JOIN movie_genres USING (movie_id) UNION ALL BY NAME SELECT * FROM votes
    )
),
cells AS (
    SELECT label AS period_label, genre, count(*) AS votes, count(DISTINCT user_id) AS users,
           count(DISTINCT movie_id) AS movies,
           round(avg(rating)::DECIMAL(38, 12), 3)::DOUBLE AS avg_rating
    FROM spread
    GROUP BY ALL
)
SELECT *, votes / sum(votes) FILTER (genre IS NULL) OVER (PARTITION BY period_label) AS vote_share
FROM cells
