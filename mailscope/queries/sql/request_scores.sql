-- Every request, once, with its error or the current model's score.
-- uses: model_scores, current_model, validate_messages
SELECT *
FROM (SELECT request_id, caller_id, sent_at, logged_at, count(*) AS n_deliveries FROM predict_requests GROUP BY ALL)
JOIN validate_messages USING (request_id)
LEFT JOIN (FROM model_scores JOIN current_model USING (model_id) WHERE kind = 'request') ON id = request_id
