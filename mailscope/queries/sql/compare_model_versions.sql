-- uses: model_scores, current_model, request_scores
SELECT
    older_models.model_id,
    count(*) FILTER (older.is_phishing AND latest.is_phishing) AS both_phishing,
    count(*) FILTER (NOT older.is_phishing AND NOT latest.is_phishing) AS both_safe,
    count(*) FILTER (NOT older.is_phishing AND latest.is_phishing) AS newly_phishing,
    count(*) FILTER (older.is_phishing AND NOT latest.is_phishing) AS newly_safe,
    avg(abs(older.p - latest.p)) AS mean_shift
FROM (SELECT model_id FROM saved_models EXCEPT FROM current_model) older_models
LEFT JOIN model_scores older ON older.kind = 'request' AND older.model_id = older_models.model_id
LEFT JOIN request_scores latest ON latest.request_id = older.id
GROUP BY ALL
