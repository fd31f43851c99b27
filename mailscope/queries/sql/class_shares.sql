-- uses: corpus
SELECT
    label,
    count(row_id) AS n,
    count(row_id) / nullif((SELECT count(*) FROM emails), 0) AS share,
    avg(text_length) AS avg_length
FROM range(2) classes(label) FULL JOIN corpus USING (label)
GROUP BY label
