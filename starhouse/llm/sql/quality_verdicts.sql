WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
),
windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
         range(5) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND (n_dup_lines <= 1 OR 10 * n_dup_lines <= 3 * len(lines))
           AND word_chars BETWEEN 3 * n_words AND 12 * n_words
           AND 2 * length(regexp_replace(body, '\P{Lu}+', '', 'g')) <= word_chars
           AND 2 * length(regexp_replace(body, '[^\p{L}\p{M}]+', '', 'g')) >= word_chars AS kept,
       n_words < 100 * len(list_filter(
           regexp_extract_all(lower(body), '[\p{L}\p{M}\p{Nd}\p{Pc}]+'),
           lambda word: word IN (
               'asshole', 'bastard', 'bitch', 'cretin', 'dickhead', 'dimwit', 'disgusting', 'dumb',
               'dumbass', 'fool', 'fuck', 'fucker', 'fucking', 'halfwit', 'idiot', 'idiotic',
               'imbecile', 'jackass', 'loser', 'moron', 'moronic', 'nitwit', 'pathetic', 'scum',
               'scumbag', 'shit', 'slut', 'stupid', 'twat', 'wanker', 'whore', 'worthless'
           ))) AS abusive
FROM texts LEFT JOIN repeats USING (row_no)
