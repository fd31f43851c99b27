-- uses: request_scores, label_classes
WITH feedback AS (
    SELECT DISTINCT feedback_id, request_id, given_at, label_classes.label AS said
    FROM request_feedback JOIN label_classes ON request_feedback.label = raw_label
)
SELECT
    logged_at::DATE AS log_date,
    count(*) FILTER (is_phishing AND said = 1) AS tp,
    count(*) FILTER (is_phishing AND said = 0) AS fp,
    count(*) FILTER (NOT is_phishing AND said = 1) AS fn,
    count(*) FILTER (NOT is_phishing AND said = 0) AS tn,
    (tp + tn) / count(*) AS accuracy
FROM request_scores JOIN feedback USING (request_id)
WHERE error IS NULL AND said IN (0, 1) AND given_at BETWEEN logged_at AND logged_at + INTERVAL 7 DAYS
GROUP BY log_date
