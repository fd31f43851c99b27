-- uses: request_scores
WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY caller_id ORDER BY sent_at) + INTERVAL 10 MINUTES AS is_new
    FROM request_scores
    WHERE is_phishing AND caller_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT caller_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_requests
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY caller_id ORDER BY sent_at) AS run FROM gaps)
GROUP BY caller_id, run
HAVING n_requests >= 3
