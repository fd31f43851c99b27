-- The features of every message under every saved model.
-- uses: term_counts
SELECT
    *,
    coalesce(n * idf / nullif(sqrt(sum((n * idf) ** 2) OVER (PARTITION BY kind, id, model_id)), 0), 0) AS feature
FROM term_counts JOIN model_terms USING (term)
