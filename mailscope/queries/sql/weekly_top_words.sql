-- uses: kept_words
WITH counts AS (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, word, count(*) AS n, min(place) AS place
    FROM kept_words
    WHERE label = 1 AND sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    counts.week_start,
    (row_number() OVER (PARTITION BY counts.week_start ORDER BY counts.n DESC, counts.place))::INT AS rank,
    counts.word,
    counts.n,
    coalesce(earlier.n, 0) AS previous_n
FROM counts LEFT JOIN counts earlier ON earlier.word = counts.word AND earlier.week_start = counts.week_start - 7
QUALIFY rank <= 10
