-- uses: label_classes
WITH spellings AS (
    SELECT feed, label_kind, raw_label, count(*) AS uses, min(row_id) AS first_row_id
    FROM emails JOIN label_classes ON emails.label IS NOT DISTINCT FROM raw_label
    GROUP BY ALL
)
SELECT
    feed,
    label_kind,
    sum(uses)::BIGINT AS n,
    sum(uses) / sum(sum(uses)) OVER (PARTITION BY feed) AS share,
    first(raw_label ORDER BY uses DESC, first_row_id) FILTER (raw_label IS NOT NULL) AS commonest_label
FROM spellings
GROUP BY feed, label_kind
