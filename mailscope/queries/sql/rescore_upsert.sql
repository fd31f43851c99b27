-- uses: replay_served_verdicts, request_scores
SELECT served.*, 'kept' AS outcome
FROM replay_served_verdicts served JOIN request_scores USING (request_id, is_phishing)
UNION ALL
SELECT
    request_id,
    fresh.model_id,
    fresh.is_phishing,
    fresh.confidence,
    if(served.model_id IS NULL, 'inserted', 'updated')
FROM replay_served_verdicts served JOIN request_scores fresh USING (request_id)
WHERE served.is_phishing IS DISTINCT FROM fresh.is_phishing
