SELECT movie_id, generate_subscripts(list, 1)::INT AS piece_no, unnest(list) AS genre,
       len(list)::INT AS pieces
FROM (SELECT movie_id, string_split(genres, '|') AS list FROM dim_movie WHERE genres <> '')
