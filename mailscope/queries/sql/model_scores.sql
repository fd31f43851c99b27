-- The score of every message under every saved model.
-- uses: scoring_texts, model_features
WITH sums AS (SELECT kind, id, model_id, sum(feature * weight) AS total FROM model_features GROUP BY ALL),
wanted AS (SELECT kind, id, unnest((SELECT list(model_id) FROM saved_models)) AS model_id FROM scoring_texts)
SELECT
    kind,
    id,
    model_id,
    intercept + coalesce(total, 0) AS score,
    1 / (1 + exp(-score)) AS p,
    score > 0 AS is_phishing,
    if(is_phishing, 'phishing', 'safe') AS verdict,
    if(is_phishing, p, 1 - p) AS exact_confidence,
    round_even(exact_confidence, 4) AS confidence
FROM wanted JOIN saved_models USING (model_id) LEFT JOIN sums USING (kind, id, model_id)
