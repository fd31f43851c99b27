-- uses: class_corpus, kept_words
WITH counts AS (
    SELECT label, word, count(*) AS n, min(place) AS place
    FROM kept_words JOIN class_corpus USING (label)
    WHERE has_enough_text
    GROUP BY ALL
)
SELECT
    label,
    (row_number() OVER (PARTITION BY label ORDER BY n DESC, place))::INT AS rank,
    word,
    n,
    n / max(n) OVER (PARTITION BY label) AS weight
FROM counts
QUALIFY rank <= 100
