-- uses: naive_bayes_terms, normalize_label
SELECT
    term,
    n_emails,
    n_safe + n_phishing AS n_occurrences,
    ln((SELECT count(*) + 1 FROM normalize_label WHERE label IN (0, 1)) / (n_emails + 1)) AS idf
FROM naive_bayes_terms
