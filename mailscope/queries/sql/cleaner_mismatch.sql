-- uses: scoring_texts, model_scores, current_model, normalize_label
WITH forms AS (FROM scoring_texts JOIN model_scores USING (kind, id) JOIN current_model USING (model_id))
SELECT
    label,
    count(*) AS n_emails,
    count(*) FILTER (c.words <> s.words) AS n_different,
    sum(len(c.words))::BIGINT AS corpus_words,
    sum(len(s.words))::BIGINT AS scoring_words,
    count(*) FILTER (c.is_phishing AND NOT s.is_phishing) AS phishing_only_corpus,
    count(*) FILTER (s.is_phishing AND NOT c.is_phishing) AS phishing_only_scoring
FROM normalize_label
JOIN forms c ON c.kind = 'corpus' AND c.id = row_id
JOIN forms s ON s.kind = 'email' AND s.id = row_id
GROUP BY label
