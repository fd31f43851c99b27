-- uses: corpus
SELECT
    loaded_at::DATE AS load_date,
    count(*) AS total,
    count(*) FILTER (label = 1) AS phishing_count,
    count(*) FILTER (label = 0) AS safe_count,
    count(*) FILTER (text = '') AS empty_count,
    sum(text_length)::BIGINT AS total_length
FROM corpus
GROUP BY ALL
