-- AUC by the rank-sum formula, with ties at their mean rank.
-- uses: model_scores, normalize_label
WITH ranked AS (
    SELECT model_id, label, is_phishing, (rank() OVER by_p + count(*) OVER by_p) / 2 AS mean_rank
    FROM model_scores JOIN normalize_label ON kind = 'email' AND id = row_id
    WHERE label IN (0, 1)
    WINDOW by_p AS (PARTITION BY model_id ORDER BY round(p, 6))
)
SELECT
    model_id,
    count(*) FILTER (is_phishing AND label = 1) AS tp,
    count(*) FILTER (is_phishing AND label = 0) AS fp,
    count(*) FILTER (NOT is_phishing AND label = 1) AS fn,
    count(*) FILTER (NOT is_phishing AND label = 0) AS tn,
    (tp + tn) / nullif(count(label), 0) AS accuracy,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
    (avg(mean_rank) FILTER (label = 1) - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS auc
FROM saved_models LEFT JOIN ranked USING (model_id)
GROUP BY model_id
