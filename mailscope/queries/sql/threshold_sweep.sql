-- uses: email_scores
SELECT
    threshold_pct::INT AS threshold_pct,
    count(*) FILTER (p > threshold_pct / 100 AND label = 1) AS tp,
    count(*) FILTER (p > threshold_pct / 100 AND label = 0) AS fp,
    count(*) FILTER (label = 1) - tp AS fn,
    count(*) FILTER (label = 0) - fp AS tn,
    tp / nullif(tp + fp, 0) AS flag_precision,
    tp / nullif(tp + fn, 0) AS flag_recall,
    fp / nullif(fp + tn, 0) AS false_alarm_rate
FROM range(1, 100) thresholds(threshold_pct) LEFT JOIN email_scores ON label IN (0, 1)
GROUP BY thresholds.threshold_pct
