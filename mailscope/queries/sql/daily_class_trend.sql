-- uses: corpus
WITH days AS (
    SELECT sent_at::DATE AS sent_date, count(*) AS total, count(*) FILTER (label = 1) AS phishing_count
    FROM corpus
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, phishing_count / total AS phishing_share, sum(phishing_count) OVER seven / sum(total) OVER seven AS share_7d
FROM days
WINDOW seven AS (ORDER BY sent_date RANGE INTERVAL 6 DAYS PRECEDING)
