-- uses: email_scores
SELECT
    is_phishing::INT AS predicted,
    least(floor(exact_confidence * 20) * 5, 95)::INT AS band_pct,
    count(*) AS n,
    count(*) FILTER (label = is_phishing::INT) AS n_correct,
    avg(exact_confidence) AS mean_confidence,
    n_correct / n AS accuracy
FROM email_scores
WHERE label IN (0, 1)
GROUP BY predicted, band_pct
