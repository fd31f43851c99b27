-- uses: corpus
SELECT
    label,
    count(row_id) AS n_emails,
    count(*) FILTER (text = '') AS n_empty,
    coalesce(length(string_agg(nullif(text, ''), ' ')), 0) AS corpus_length,
    corpus_length >= 10 AS has_enough_text,
    avg(text_length) AS avg_length,
    avg(word_count) AS avg_words
FROM range(2) classes(label) LEFT JOIN corpus USING (label)
GROUP BY label
