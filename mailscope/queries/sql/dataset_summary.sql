-- uses: corpus, word_ranking
SELECT
    count(*) AS total,
    count(*) FILTER (label = 1) AS phishing_count,
    count(*) FILTER (label = 0) AS safe_count,
    count(*) FILTER (label NOT IN (0, 1)) AS other_count,
    round_even(1000 * phishing_count / nullif(total, 0), 0) / 10 AS phishing_pct,
    round_even(1000 * safe_count / nullif(total, 0), 0) / 10 AS safe_pct,
    (SELECT coalesce(string_agg(word, ', ' ORDER BY rank), 'N/A') FROM word_ranking WHERE rank <= 5) AS top_words,
    round_even(avg(text_length) FILTER (label = 1), 0)::BIGINT AS avg_phishing_length,
    round_even(avg(text_length) FILTER (label = 0), 0)::BIGINT AS avg_safe_length
FROM corpus
