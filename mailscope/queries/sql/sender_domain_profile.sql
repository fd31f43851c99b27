-- uses: corpus, kept_words, sender_domains
WITH counts AS (
    SELECT domain, word, count(*) AS n, min(place) AS place
    FROM kept_words JOIN sender_domains USING (row_id)
    WHERE label = 1
    GROUP BY ALL
),
lists AS (SELECT domain, list(word ORDER BY n DESC, place)[:5] AS words FROM counts GROUP BY domain)
SELECT
    domain AS sender_domain,
    count(*) AS total,
    count(*) FILTER (label = 1) AS phishing_count,
    phishing_count / total AS phishing_share,
    min(sent_at) AS first_sent,
    max(sent_at) AS last_sent,
    coalesce(array_to_string(words, ', '), 'N/A') AS top_words
FROM corpus JOIN sender_domains USING (row_id) LEFT JOIN lists USING (domain)
GROUP BY domain, words
