-- uses: corpus, label_classes
WITH winners AS (
    SELECT row_id, review_id, label_classes.label AS reviewed_label
    FROM label_reviews JOIN label_classes ON label_reviews.label = raw_label
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
)
SELECT
    row_id,
    text,
    coalesce(reviewed_label, corpus.label) AS label,
    review_id,
    coalesce(reviewed_label <> corpus.label, false) AS changed
FROM corpus LEFT JOIN winners USING (row_id)
