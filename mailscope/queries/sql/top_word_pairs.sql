-- uses: kept_words
WITH counts AS (
    SELECT a.label, a.word || ' ' || b.word AS phrase, count(*) AS n, min(a.place) AS place
    FROM kept_words a JOIN kept_words b ON b.row_id = a.row_id AND b.pos = a.pos + 1
    WHERE a.label IN (0, 1)
    GROUP BY ALL
)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY n DESC, place))::INT AS rank, phrase, n
FROM counts
QUALIFY rank <= 20
