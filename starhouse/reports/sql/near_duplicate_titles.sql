WITH spellings AS (
    SELECT translate(trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS spelling,
           min(movie_id) AS movie_id, count(*) AS movies
    FROM dim_movie
    GROUP BY spelling
    HAVING length(spelling) >= 5
),
cuts AS (
    -- Every way to cut a spelling into a head and a tail with at most one code point between.
    SELECT movie_id, left(spelling, cut) AS head, substr(spelling, cut + 1 + gap) AS tail
    FROM (SELECT *, unnest(range(length(spelling) + 1)) AS cut FROM spellings), range(2) AS g(gap)
),
pairs AS (
    SELECT DISTINCT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b
    FROM cuts a JOIN cuts b USING (head, tail)
    WHERE a.movie_id < b.movie_id
)
SELECT movie_id_a, movie_id_b, a.spelling AS spelling_a, b.spelling AS spelling_b,
       a.movies AS movies_a, b.movies AS movies_b
FROM pairs
JOIN spellings a ON a.movie_id = movie_id_a
JOIN spellings b ON b.movie_id = movie_id_b
