-- uses: request_scores
SELECT
    date_trunc('hour', sent_at) AS window_start,
    count(*) AS n_requests,
    count(*) FILTER (verdict = 'phishing') AS n_phishing,
    count(*) FILTER (verdict = 'safe') AS n_safe,
    count(error) AS n_rejected
FROM request_scores
WHERE logged_at <= sent_at + INTERVAL 24 HOURS
GROUP BY ALL
