-- uses: naive_bayes_terms, normalize_label
SELECT
    * EXCLUDE (n_emails),
    (SELECT ln((sum(1 - label) + 1) / (count(*) + 2)) FROM normalize_label WHERE label IN (0, 1)) AS log_prior_safe,
    (SELECT ln((sum(label) + 1) / (count(*) + 2)) FROM normalize_label WHERE label IN (0, 1)) AS log_prior_phishing
FROM naive_bayes_terms
