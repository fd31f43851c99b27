-- uses: kept_words
SELECT word, count(*) AS n, min(row_id) AS first_row_id, arg_min(pos, place) AS first_pos
FROM kept_words
WHERE label = 1
GROUP BY word
