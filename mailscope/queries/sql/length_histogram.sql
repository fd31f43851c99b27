-- uses: corpus
SELECT
    *,
    n / sum(n) OVER (PARTITION BY label) AS share,
    sum(n) OVER (PARTITION BY label ORDER BY bucket_start) / sum(n) OVER (PARTITION BY label) AS cumulative_share
FROM (SELECT label, text_length // 100 * 100 AS bucket_start, count(*) AS n FROM corpus GROUP BY ALL)
WHERE label IN (0, 1)
