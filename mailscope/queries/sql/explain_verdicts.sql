-- uses: model_features, request_scores
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY feature * weight DESC, term))::INT AS rank,
    term,
    feature * weight AS contribution
FROM request_scores JOIN model_features USING (kind, id, model_id)
WHERE is_phishing AND contribution > 0
QUALIFY rank <= 3
