-- uses: request_scores
SELECT
    caller_id,
    sum(n_deliveries)::BIGINT AS n_deliveries,
    count(*) AS n_requests,
    count(*) FILTER (error = 'Invalid payload') AS n_invalid,
    count(*) FILTER (error = 'Empty email text') AS n_empty,
    count(*) FILTER (verdict = 'phishing') AS n_phishing,
    count(*) FILTER (verdict = 'safe') AS n_safe,
    avg(exact_confidence) AS mean_confidence
FROM request_scores
GROUP BY caller_id
