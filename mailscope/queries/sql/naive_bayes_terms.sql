-- uses: term_counts, normalize_label
WITH counts AS (
    SELECT term, count(*) AS n_emails, sum(n * (1 - label))::BIGINT AS n_safe, sum(n * label)::BIGINT AS n_phishing
    FROM term_counts JOIN normalize_label ON kind = 'email' AND id = row_id
    WHERE label IN (0, 1) AND length(term) >= 2
    GROUP BY term
    HAVING n_emails >= 5
)
SELECT
    *,
    ln((n_safe + 1) / (sum(n_safe) OVER () + count(*) OVER ())) AS log_p_safe,
    ln((n_phishing + 1) / (sum(n_phishing) OVER () + count(*) OVER ())) AS log_p_phishing
FROM counts
