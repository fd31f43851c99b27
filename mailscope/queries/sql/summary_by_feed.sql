-- uses: corpus, kept_words
WITH counts AS (SELECT feed, word, count(*) AS n, min(place) AS place FROM kept_words WHERE label = 1 GROUP BY ALL),
lists AS (SELECT feed AS list_feed, list(word ORDER BY n DESC, place)[:5] AS words FROM counts GROUP BY feed)
SELECT
    feed,
    count(*) AS total,
    count(*) FILTER (label = 1) AS phishing_count,
    count(*) FILTER (label = 0) AS safe_count,
    phishing_count / total AS phishing_share,
    coalesce(array_to_string(words, ', '), 'N/A') AS top_words,
    avg(text_length) FILTER (label = 1) AS avg_phishing_length,
    avg(text_length) FILTER (label = 0) AS avg_safe_length
FROM corpus LEFT JOIN lists ON feed IS NOT DISTINCT FROM list_feed
GROUP BY feed, words
