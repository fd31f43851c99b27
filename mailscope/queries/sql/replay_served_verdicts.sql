-- uses: model_scores, request_scores
WITH served AS (
    SELECT request_id, first(saved_models.model_id ORDER BY released_at DESC, saved_models.model_id DESC) AS model_id
    FROM request_scores LEFT JOIN saved_models ON released_at <= logged_at
    WHERE error IS NULL
    GROUP BY request_id
)
SELECT request_id, served.model_id, is_phishing, confidence
FROM served LEFT JOIN model_scores ON kind = 'request' AND id = request_id AND model_scores.model_id = served.model_id
