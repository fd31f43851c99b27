-- uses: request_scores
SELECT request_id, verdict AS label, confidence, is_phishing, error
FROM predict_requests JOIN request_scores USING (request_id)
