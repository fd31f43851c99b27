-- uses: request_scores, term_counts
WITH days AS (
    SELECT logged_at::DATE AS log_date, count(*) AS n_requests FROM request_scores WHERE error IS NULL GROUP BY ALL
),
words AS (
    SELECT logged_at::DATE AS log_date, term, idf IS NULL AS is_unknown, sum(n) AS n
    FROM request_scores JOIN term_counts USING (kind, id) LEFT JOIN model_terms USING (model_id, term)
    WHERE length(term) > 1
    GROUP BY ALL
)
SELECT
    log_date,
    n_requests,
    coalesce(sum(n), 0)::BIGINT AS n_words,
    coalesce(sum(n) FILTER (is_unknown), 0)::BIGINT AS n_unknown,
    n_unknown / nullif(n_words, 0) AS unknown_share,
    first(term ORDER BY n DESC, term) FILTER (is_unknown) AS top_unknown
FROM days LEFT JOIN words USING (log_date)
GROUP BY log_date, n_requests
