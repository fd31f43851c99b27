-- uses: cleaning_steps
WITH texts AS (
    SELECT source, label, string_split(string_agg(cleaned, ' ' ORDER BY source_id), ' ') AS words
    FROM cleaning_steps
    WHERE source IN ('emails', 'template_emails') AND label IN (0, 1) AND cleaned <> ''
    GROUP BY source, label
    HAVING sum(length(cleaned) + 1) > 10
),
shown AS (
    FROM (SELECT source, label, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    ANTI JOIN cloud_stop_words USING (word)
),
spellings AS (
    SELECT source, label, word AS spelling, count(*) AS n, min(place) AS place FROM shown GROUP BY ALL
    UNION ALL
    SELECT one.source, one.label, one.word || ' ' || next.word, count(*), min(one.place)
    FROM shown AS one JOIN (SELECT * REPLACE (place - 1 AS place) FROM shown) AS next USING (source, label, place)
    GROUP BY ALL
),
folded AS (
    SELECT own.*, coalesce(singular.spelling, own.spelling) AS entry
    FROM spellings AS own LEFT JOIN (FROM spellings WHERE spelling NOT LIKE '%s') AS singular
    ON own.source = singular.source AND own.label = singular.label AND own.spelling = singular.spelling || 's'
),
merged AS (
    SELECT
        * REPLACE (sum(n) OVER (PARTITION BY source, label, entry)::DOUBLE AS n),
        sum(if(spelling LIKE '% %', 0, n)) OVER (PARTITION BY source, label)::DOUBLE AS total
    FROM folded
),
pairs AS (
    SELECT pair.*, one.entry AS first_word, other.entry AS second_word, one.n AS a, other.n AS b
    FROM merged AS pair
    JOIN merged AS one
    ON one.source = pair.source AND one.label = pair.label AND one.spelling = split_part(pair.entry, ' ', 1)
    JOIN merged AS other
    ON other.source = pair.source AND other.label = pair.label AND other.spelling = split_part(pair.entry, ' ', 2)
    WHERE pair.spelling = pair.entry
),
phrases AS (
    FROM pairs
    WHERE 2 * list_sum([
        cell[1] * ln(cell[1] * total / cell[2])
        FOR cell IN [
            [n, a * b], [a - n, a * (total - b)], [b - n, (total - a) * b],
            [total - a - b + n, (total - a) * (total - b)]
        ]
        IF least(cell[1], cell[2]) > 0
    ]) > 30
),
entries AS (
    SELECT source, label, entry, sum(n)::BIGINT AS n, min(place) AS place
    FROM (
        SELECT source, label, entry, n, place FROM merged WHERE spelling = entry AND entry NOT LIKE '% %'
        UNION ALL
        SELECT source, label, entry, n, place FROM phrases
        UNION ALL
        SELECT source, label, unnest([first_word, second_word]), -n, NULL FROM phrases
    )
    GROUP BY ALL
)
SELECT
    source,
    label,
    (row_number() OVER (PARTITION BY source, label ORDER BY n DESC, entry LIKE '% %', place))::INT AS rank,
    entry,
    n,
    n / max(n) OVER (PARTITION BY source, label) AS weight
FROM entries
WHERE n > 0
QUALIFY rank <= 100
